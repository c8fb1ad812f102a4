"""Durable pieces shared by the maintained streaming views.

``land`` appends one micro-batch of raw rows under the batch's id, so a batch
replayed after a failure overwrites exactly its own earlier attempt.
``ScopedResults`` stores recomputed results per scope (a stay or a patient):
each batch writes the complete new rows of every scope it touched, plus a
marker per touched scope, and the current table is, for every scope, the rows
of the latest batch that touched it. Empty results and deletions need no
special rows, and replaying a batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepath.sources.store import NO_DATA_FILES, NO_FOLDER

BATCH = "_batch"
BUCKET = "_bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable hash bucket of a key, used to prune landed rows by key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def has_rows(spark: SparkSession, path: str) -> bool:
    """False only where nothing was written yet, or only empty batches were."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in (NO_FOLDER, NO_DATA_FILES):
            return False
        raise


def _write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def land(rows: DataFrame, path: str, batch_id: int, bucket_key: str | None = None, buckets: int = 64) -> None:
    """Append a batch of raw rows, idempotently per batch id (optionally bucketed by key)."""
    out = rows.withColumn(BATCH, F.lit(batch_id))
    parts = [BATCH]
    if bucket_key:
        out = out.withColumn(BUCKET, bucket_of(F.col(bucket_key), buckets))
        parts = [BUCKET, BATCH]
    _write_partitions(out, path, parts)


def land_new(rows: DataFrame, keys: list[str], path: str, batch_id: int) -> DataFrame:
    """Land one row for each of the batch's ``keys`` that no earlier batch landed; returns these rows.

    The landed rows are themselves the memory of what was seen. They are
    looked up with one join a batch, which stays fast where a key-value store
    would be asked for every row. A batch that runs again picks the same rows.
    """
    spark, others = rows.sparkSession, [c for c in rows.columns if c not in keys]
    new = rows.select(*keys).distinct()
    if others:
        new = rows.groupBy(*keys).agg(F.min(F.struct(*others)).alias("rest")).select(*keys, "rest.*")
    if has_rows(spark, path):
        earlier = spark.read.parquet(path).where(F.col(BATCH) < batch_id).select(*[F.col(k).alias(f"__{k}") for k in keys])
        new = new.join(earlier, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys], "left_anti")
    land(new.select(*rows.columns), path, batch_id)
    schema = StructType([*rows.schema.fields, StructField(BATCH, LongType())])
    return spark.read.schema(schema).parquet(path).where(F.col(BATCH) == batch_id).drop(BATCH)


def read_landed(spark: SparkSession, path: str, schema, buckets: list[int] | None = None) -> DataFrame:
    """All landed rows (optionally only some buckets, pruned by folder), without bookkeeping columns."""
    df = spark.read.parquet(path)
    if buckets is not None and BUCKET in df.columns:
        df = df.where(F.col(BUCKET).isin(buckets))
    return df.select(*schema.fieldNames())


class ScopedResults:
    """Results recomputed per scope, readable as one current table."""

    def __init__(self, path: str, scope: list[str]):
        self.rows_path = f"{path}/rows"
        self.scopes_path = f"{path}/scopes"
        self.scope = list(scope)

    def write(self, rows: DataFrame, scopes: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as the complete results of ``scopes`` (columns named like the scope)."""
        _write_partitions(scopes.select(*self.scope).distinct().withColumn(BATCH, F.lit(batch_id)),
                          self.scopes_path, [BATCH])
        _write_partitions(rows.withColumn(BATCH, F.lit(batch_id)), self.rows_path, [BATCH])

    def exists(self, spark: SparkSession) -> bool:
        """Whether any scope was stored yet; a storage error is raised, not taken for an empty table."""
        return has_rows(spark, self.scopes_path)

    def current(self, spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
        """For every scope, the rows written by the latest batch that touched it."""
        latest = spark.read.parquet(self.scopes_path).groupBy(*self.scope).agg(F.max(BATCH).alias(BATCH))
        rows = spark.read.parquet(self.rows_path)
        current = rows.join(latest.hint("merge"), [*self.scope, BATCH], "left_semi")
        return current.select(*(columns or [c for c in rows.columns if c != BATCH]))
