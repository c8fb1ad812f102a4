"""Publishing tables: versioned Parquet folders behind one catalog name.

Each write goes to a fresh folder ``{root}/{table}/v_{run}``. Only after the
write has finished does the catalog entry move to it (``CREATE TABLE`` the
first time, ``ALTER TABLE ... SET LOCATION`` afterwards), a single metadata
switch. Readers see the whole previous version or the whole new one; a failed
or stopped write leaves a stray folder and the old version published. Old
version folders are kept for readers still scanning them; see
``carepath.sources.history`` for retiring them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carepath.session import run_id


# What Spark reports for a folder that was written without any row; its schema can't be told.
NO_DATA_FILES = "UNABLE_TO_INFER_SCHEMA"
# What it reports for a folder that was never written.
NO_FOLDER = "PATH_NOT_FOUND"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def default_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where published versions live by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def switch_location(spark: SparkSession, table: str, path: str) -> None:
    """Point ``table`` at ``path``, creating the catalog entry if absent."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")


def new_version_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    """A fresh folder for the next version of ``table``."""
    return f"{(root or default_root(spark))}/{table}/v_{run_id()}"


def publish_to(spark: SparkSession, df: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``df`` to a fresh folder and switch ``table`` to it."""
    df.write.mode("errorifexists").parquet(path)
    switch_location(spark, table, path)
    return spark.table(table)


def publish(spark: SparkSession, df: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and switch the table to it."""
    return publish_to(spark, df, table, new_version_path(spark, table, root))


def ensure_table(spark: SparkSession, table: str, schema: StructType, root: str | None = None) -> DataFrame:
    """Create ``table`` empty with ``schema`` if it does not exist yet."""
    if not spark.catalog.tableExists(table):
        publish(spark, spark.createDataFrame([], schema), table, root)
    return spark.table(table)


def table_location(spark: SparkSession, table: str) -> str | None:
    """Current folder of a published table, or None when it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def publish_partitioned(spark: SparkSession, df: DataFrame, table: str, partition_col: str,
                        root: str | None = None) -> DataFrame:
    """Publish ``df`` as a new version of ``table`` partitioned by ``partition_col``."""
    path = f"{(root or default_root(spark))}/{table}/v_{run_id()}"
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                            if f.name != partition_col)
        part_type = df.schema[partition_col].dataType.simpleString()
        spark.sql(f"CREATE TABLE {_quote(table)} ({columns}, `{partition_col}` {part_type}) USING parquet "
                  f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, partition_col: str,
                       values: list[int], root: str | None = None) -> DataFrame:
    """Replace the listed integer partitions of ``table`` with the rows of ``df``.

    ``df`` holds the complete new contents of those partitions. They are
    written to fresh folders first; then each partition is switched to its new
    folder (or dropped when it has no rows left), one atomic catalog change per
    partition. Other partitions are not touched, and a stopped run leaves each
    partition either old or new, so the update can simply be run again.
    """
    if not values:
        return spark.table(table)
    path = f"{(root or default_root(spark))}/{table}/parts_{run_id()}"
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    try:
        written = {int(r[0]) for r in spark.read.parquet(path).select(partition_col).distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != NO_DATA_FILES:
            raise
        written = set()   # every listed partition became empty
    name = _quote(table)
    for v in sorted(values):
        spec = f"PARTITION (`{partition_col}` = {int(v)})"
        if v in written:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION '{path}/{partition_col}={v}'")
            spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{path}/{partition_col}={v}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(table)
    return spark.table(table)
