"""Quality checks and schema tests on the analyst table.

Single checks compute only the columns they test from the raw tables; the
quality scan and the audit read the table as it was published. All numeric checks run in one aggregate over the table; the
reference check is one anti-join against the raw encounters. Failing checks
are reported as rows, never raised, so every check always runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.timefns import utc_instant
from carepath.operators import quality as q
from carepath.operators.encounters import index_encounters
from carepath.operators.vitals import vitals_final_24h
from carepath.plans import mart as mart_plan
from carepath.plans.readmission import BUILD_TIME, CHECK_TIME, INDEX_SQL
from carepath.sources.store import default_root
from carepath.sources.tables import read_clinical, read_table

KEY_COLUMNS = ["patient_key", "encounter_id"]
RANGE_BOUNDS = {"avg_heart_rate_final_24h": (30.0, 250.0), "min_spo2_final_24h": (50.0, 100.0)}
MAX_AGE_HOURS = 24.0
REPORT_TABLE = "mart_quality_reports"


def _mart_rows(spark: SparkSession, root: str, built_at: str = BUILD_TIME) -> DataFrame:
    """The analyst table's rows with their keys and load time, which come from the encounters alone.

    The table has one row per index stay, so checks of these columns need no returns or vitals.
    """
    return index_encounters(read_table(spark, root, "encounters")).withColumn("_loaded_at", mart_plan.as_instant(built_at))


CHECK_FRESHNESS_SQL = INDEX_SQL + """SELECT max(_loaded_at)::TIMESTAMPTZ AS newest_loaded_at,
  floor(epoch_us(TIMESTAMP '2025-03-01 06:00:00' - max(_loaded_at)) / 1e6)::BIGINT AS age_seconds,
  coalesce(TIMESTAMP '2025-03-01 06:00:00' - max(_loaded_at) < INTERVAL 24 HOUR, false) AS passed FROM mart"""
CHECK_MISSING_SQL = INDEX_SQL + """SELECT 'patient_key' AS column_name, count(*) FILTER (WHERE patient_key IS NULL)
  AS missing_count, count(*) FILTER (WHERE patient_key IS NULL) = 0 AS passed FROM mart
UNION ALL SELECT 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL),
  count(*) FILTER (WHERE encounter_id IS NULL) = 0 FROM mart"""
CHECK_RANGE_SQL = INDEX_SQL + """SELECT 'avg_heart_rate_final_24h' AS column_name, 30.0::DOUBLE AS low,
  250.0::DOUBLE AS high, count(*) FILTER (WHERE avg_heart_rate_final_24h < 30 OR avg_heart_rate_final_24h > 250)
  AS invalid_count,
  count(*) FILTER (WHERE avg_heart_rate_final_24h < 30 OR avg_heart_rate_final_24h > 250) = 0 AS passed FROM mart
UNION ALL SELECT 'min_spo2_final_24h', 50.0, 100.0,
  count(*) FILTER (WHERE min_spo2_final_24h < 50 OR min_spo2_final_24h > 100),
  count(*) FILTER (WHERE min_spo2_final_24h < 50 OR min_spo2_final_24h > 100) = 0 FROM mart"""
CHECK_REFERENCE_SQL = INDEX_SQL + """SELECT count(*) AS orphan_count, count(*) = 0 AS passed FROM mart m
WHERE m.encounter_id IS NOT NULL AND m.encounter_id NOT IN (SELECT encounter_id FROM encounters)"""
NULL_KEY_ROWS_SQL = INDEX_SQL + """SELECT 'patient_key' AS failed_column, patient_key, encounter_id, admission_date
FROM mart WHERE patient_key IS NULL
UNION ALL SELECT 'encounter_id', patient_key, encounter_id, admission_date FROM mart WHERE encounter_id IS NULL"""
TEST_MART_SCHEMA_SQL = INDEX_SQL + """SELECT 'not_null_patient_key' AS test_name,
  count(*) FILTER (WHERE patient_key IS NULL) AS failures, count(*) FILTER (WHERE patient_key IS NULL) = 0 AS passed
FROM mart
UNION ALL SELECT 'not_null_encounter_id', count(*) FILTER (WHERE encounter_id IS NULL),
  count(*) FILTER (WHERE encounter_id IS NULL) = 0 FROM mart
UNION ALL SELECT 'relationships_encounter_id_to_encounters', count(*), count(*) = 0 FROM mart
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters)"""
SCAN_MART_QUALITY_SQL = INDEX_SQL + """SELECT 'freshness(_loaded_at) < 24h' AS check_name,
  epoch_us(TIMESTAMP '2025-03-01 06:00:00' - max(_loaded_at)) / 3.6e9 AS measure,
  coalesce(TIMESTAMP '2025-03-01 06:00:00' - max(_loaded_at) < INTERVAL 24 HOUR, false) AS passed FROM mart
UNION ALL SELECT 'missing_count(patient_key) = 0', count(*) FILTER (WHERE patient_key IS NULL),
  count(*) FILTER (WHERE patient_key IS NULL) = 0 FROM mart
UNION ALL SELECT 'missing_count(encounter_id) = 0', count(*) FILTER (WHERE encounter_id IS NULL),
  count(*) FILTER (WHERE encounter_id IS NULL) = 0 FROM mart
UNION ALL SELECT 'invalid_count(avg_heart_rate_final_24h) = 0',
  count(*) FILTER (WHERE avg_heart_rate_final_24h < 30 OR avg_heart_rate_final_24h > 250),
  count(*) FILTER (WHERE avg_heart_rate_final_24h < 30 OR avg_heart_rate_final_24h > 250) = 0 FROM mart
UNION ALL SELECT 'invalid_count(min_spo2_final_24h) = 0',
  count(*) FILTER (WHERE min_spo2_final_24h < 50 OR min_spo2_final_24h > 100),
  count(*) FILTER (WHERE min_spo2_final_24h < 50 OR min_spo2_final_24h > 100) = 0 FROM mart
UNION ALL SELECT 'values in (encounter_id) must exist in encounters (encounter_id)', count(*), count(*) = 0
FROM mart WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters)"""
ORPHAN_ROWS_SQL = """SELECT 'diagnoses' AS source_table, diagnosis_id AS row_id, encounter_id, patient_key
FROM (SELECT DISTINCT * FROM diagnoses) WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)
UNION ALL SELECT 'vitals', vital_id, encounter_id, patient_key FROM (SELECT DISTINCT * FROM vitals)
WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)"""


def check_freshness(spark: SparkSession, root: str, built_at: str = BUILD_TIME, checked_at: str = CHECK_TIME,
                    max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Whether the newest ``_loaded_at`` is under ``max_age_hours`` old at ``checked_at``."""
    return q.check_freshness(_mart_rows(spark, root, built_at), checked_at, "_loaded_at", max_age_hours)


def check_missing(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the two key columns."""
    return q.check_missing(_mart_rows(spark, root), KEY_COLUMNS)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Present vitals values outside their plausible range; stays without readings have none to check."""
    index = index_encounters(read_table(spark, root, "encounters"))
    return q.check_range(vitals_final_24h(index, read_table(spark, root, "vitals")), RANGE_BOUNDS)


def check_reference(spark: SparkSession, root: str) -> DataFrame:
    """Analyst-table encounter ids with no raw encounter."""
    return q.check_reference(_mart_rows(spark, root), read_table(spark, root, "encounters"), "encounter_id")


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Analyst-table rows breaking the not-null rule, once per failed column."""
    return q.null_key_rows(_mart_rows(spark, root), KEY_COLUMNS,
                           ["patient_key", "encounter_id", "admission_date"])


def mart_schema_tests(mart: DataFrame, encounters: DataFrame) -> DataFrame:
    """The declared schema tests: two not-null keys and the relationship to encounters."""
    counts = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in KEY_COLUMNS])
    orphans = q.check_reference(mart, encounters, "encounter_id").select(F.col("orphan_count").alias("n"))
    nulls = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f"not_null_{c}").alias("test_name"), F.col(c).cast("long").alias("failures"))
        for c in KEY_COLUMNS])).alias("r")).select("r.*")
    rel = orphans.select(F.lit("relationships_encounter_id_to_encounters").alias("test_name"),
                         F.col("n").alias("failures"))
    return nulls.unionByName(rel).withColumn("passed", F.col("failures") == 0)


def test_mart_schema(spark: SparkSession, root: str) -> DataFrame:
    """Run the analyst table's schema tests."""
    return mart_schema_tests(_mart_rows(spark, root), read_table(spark, root, "encounters"))


def _check_row(name: str, count_column: str):
    count = F.col(count_column)
    return F.struct(F.lit(name).alias("check_name"), count.cast("double").alias("measure"),
                    (count == 0).alias("passed"))


def quality_scan(mart: DataFrame, encounters: DataFrame, checked_at: str,
                 max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """The six declared checks as (check_name, measure, passed); one aggregate plus one anti-join."""
    checked = utc_instant(checked_at)
    newest = F.max("_loaded_at")
    age_micros = F.unix_micros(checked) - F.unix_micros(newest)
    measures = mart.agg(
        (age_micros / F.lit(3.6e9)).alias("fresh"),
        F.count_if(F.col("patient_key").isNull()).alias("miss_p"),
        F.count_if(F.col("encounter_id").isNull()).alias("miss_e"),
        *[F.count_if(q.out_of_range(F.col(c), lo, hi)).alias(f"bad_{c}") for c, (lo, hi) in RANGE_BOUNDS.items()],
    )
    rows = measures.select(F.explode(F.array(
        F.struct(F.lit("freshness(_loaded_at) < 24h").alias("check_name"), F.col("fresh").alias("measure"),
                 F.coalesce(F.col("fresh") < F.lit(max_age_hours), F.lit(False)).alias("passed")).cast(
            "struct<check_name:string,measure:double,passed:boolean>"),
        *[_check_row(f"missing_count({c}) = 0", a) for c, a in (("patient_key", "miss_p"), ("encounter_id", "miss_e"))],
        *[_check_row(f"invalid_count({c}) = 0", f"bad_{c}") for c in RANGE_BOUNDS],
    )).alias("r")).select("r.*")
    ref = q.check_reference(mart, encounters, "encounter_id").select(
        F.lit("values in (encounter_id) must exist in encounters (encounter_id)").alias("check_name"),
        F.col("orphan_count").cast("double").alias("measure"), "passed")
    return rows.unionByName(ref)


def scan_stored_mart(spark: SparkSession, encounters: DataFrame, checked_at: str, table: str = mart_plan.MART_TABLE,
                     report_table: str = REPORT_TABLE, warehouse: str | None = None) -> DataFrame:
    """Run the six checks on the published analyst ``table`` and keep their report.

    The report table is partitioned by the check instant, so each run's report
    stays whole and a rerun of the same instant replaces only its own report.
    """
    report = quality_scan(spark.table(table), encounters, checked_at)
    stamped = report.withColumn("checked_at", F.lit(checked_at))
    path = f"{warehouse or default_root(spark)}/{report_table}"
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("checked_at").parquet(path))
    stored = spark.read.schema(stamped.schema).parquet(path).where(F.col("checked_at") == F.lit(checked_at))
    return stored.select("check_name", "measure", "passed")


def scan_mart_quality(spark: SparkSession, root: str, built_at: str = BUILD_TIME, checked_at: str = CHECK_TIME,
                      warehouse: str | None = None) -> DataFrame:
    """Publish the analyst table, then run the six checks on its stored rows and keep their report."""
    t = read_clinical(spark, root)
    mart_plan.build_readmission_mart(spark, t.encounters, t.diagnoses, t.vitals, built_at, root=warehouse)
    return scan_stored_mart(spark, t.encounters, checked_at, warehouse=warehouse)


def differing_rows(stored: DataFrame, rebuilt: DataFrame, key: str = "encounter_id", ignored: str = "_loaded_at",
                   tolerance: float = 1e-9) -> DataFrame:
    """Where a stored table and a fresh build differ: the key, ``status`` and ``changed_columns``.

    A key is 'missing' when only the build has it, 'extra' when only the stored
    table has it, and 'changed' when a column other than ``ignored`` differs.
    NULL equals NULL. Doubles are equal within ``tolerance``, absolute or
    relative, since sums taken in another order differ in their last bits.
    """
    old, new = (df.select(F.struct(*rebuilt.columns).alias(side)) for df, side in ((stored, "old"), (rebuilt, "new")))
    both = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")

    def differs(column: str, kind: str):
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        same = a.eqNullSafe(b)
        if kind == "double":
            near = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
            same = same | F.coalesce(near, F.lit(False))
        return F.when(~same, F.lit(column))

    changed = F.array_compact(F.array(*(
        differs(f.name, f.dataType.typeName()) for f in rebuilt.schema.fields if f.name not in (key, ignored))))
    status = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").when(F.size(changed) > 0, "changed")
    return both.select(F.coalesce(f"old.{key}", f"new.{key}").alias(key), status.alias("status"), changed.alias("changed")).where(
        "status IS NOT NULL").select(key, "status", F.when(F.col("status") == "changed", F.col("changed")).alias("changed_columns"))


def audit_stored_mart(spark: SparkSession, encounters: DataFrame, diagnoses: DataFrame, vitals: DataFrame, checked_at: str,
                      table: str = mart_plan.MART_TABLE, warehouse: str | None = None) -> DataFrame:
    """Check the published analyst ``table`` and list the stays on which it differs from what current sources give.

    The table itself is only read. The six checks' report is kept beside it.
    """
    scan_stored_mart(spark, encounters, checked_at, table, f"{table}_quality_reports", warehouse)
    return differing_rows(spark.table(table), mart_plan.readmission_mart(encounters, diagnoses, vitals, checked_at))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct diagnosis and reading rows naming an encounter that does not exist."""
    encounters = read_table(spark, root, "encounters")
    # Orphans are few: find them with the anti-join first, then drop exact repeats among them.
    dx = q.orphan_keys(read_table(spark, root, "diagnoses"), encounters, "encounter_id").distinct().select(
        F.lit("diagnoses").alias("source_table"), F.col("diagnosis_id").alias("row_id"), "encounter_id",
        "patient_key")
    vit = q.orphan_keys(read_table(spark, root, "vitals"), encounters, "encounter_id").distinct().select(
        F.lit("vitals").alias("source_table"), F.col("vital_id").alias("row_id"), "encounter_id", "patient_key")
    # Distinct source rows can coincide in these four columns; each distinct row is reported.
    return dx.unionByName(vit)
