"""Keeping the published analyst table current.

``refresh_mart`` is the scheduled full rebuild: it recomputes from the
current sources and switches the published table to the new version in one
step. ``refresh_mart_incrementally`` brings a stored table up to date from
newly arrived rows, recomputing only the patients those rows touch: a
patient's rows depend on all of that patient's stays (returns), and a stay's
rows on its own diagnoses and readings, so nothing outside the touched
patients can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.plans import mart as mart_plan
from carepath.plans.readmission import BUILD_TIME
from carepath.sources.store import publish_partitioned, replace_partitions
from carepath.sources.tables import read_clinical

VALUE_COLUMNS = [c for c in mart_plan.MART_COLUMNS if c != "_loaded_at"]


def refresh_mart(spark: SparkSession, encounters: DataFrame, diagnoses: DataFrame, vitals: DataFrame,
                 now: str | None = None, table: str = mart_plan.MART_TABLE, root: str | None = None) -> DataFrame:
    """Rebuild and republish the analyst table; the previous version stays readable until the switch."""
    return mart_plan.build_readmission_mart(spark, encounters, diagnoses, vitals, now, table, root)


def refresh_readmission_mart(spark: SparkSession, root: str, now: str = BUILD_TIME,
                             table: str = mart_plan.MART_TABLE, warehouse: str | None = None) -> DataFrame:
    """Scheduled full rebuild of the published analyst table from the current sources."""
    t = read_clinical(spark, root)
    return refresh_mart(spark, t.encounters, t.diagnoses, t.vitals, now, table, warehouse)


def touched_encounter_ids(encounters: DataFrame, new_encounters: DataFrame, new_diagnoses: DataFrame,
                          new_vitals: DataFrame) -> DataFrame:
    """Ids of every stay of every patient touched by new rows (patient keys as exact text).

    A patient is touched by a new stay row, or by a new diagnosis or reading
    of one of their stays. A new row for a known id also touches the patients
    of that id's other rows.
    """
    arrived_ids = (new_encounters.select("encounter_id").unionByName(new_diagnoses.select("encounter_id"))
                   .unionByName(new_vitals.select("encounter_id")).distinct())
    patients = (new_encounters.select("patient_key")
                .unionByName(encounters.join(arrived_ids, "encounter_id", "left_semi").select("patient_key"))
                .distinct())
    return encounters.join(patients, "patient_key", "left_semi").select("encounter_id").distinct()


PATIENT_BUCKETS = 256
BUCKET_COLUMN = "patient_bucket"


def patient_bucket(buckets: int = PATIENT_BUCKETS):
    return F.pmod(F.xxhash64(F.col("patient_key")), F.lit(buckets)).cast("int")


def publish_keyed_mart(spark: SparkSession, mart: DataFrame, table: str, root: str | None = None,
                       buckets: int = PATIENT_BUCKETS) -> DataFrame:
    """Store an analyst table partitioned by patient bucket, ready for incremental updates."""
    return publish_partitioned(spark, mart.withColumn(BUCKET_COLUMN, patient_bucket(buckets)), table,
                               BUCKET_COLUMN, root)


def refresh_mart_incrementally(spark: SparkSession, table: str, encounters: DataFrame, diagnoses: DataFrame,
                               vitals: DataFrame, new_encounters: DataFrame, new_diagnoses: DataFrame,
                               new_vitals: DataFrame, now: str, root: str | None = None,
                               buckets: int = PATIENT_BUCKETS) -> DataFrame:
    """Update the stored analyst ``table`` in place by encounter_id after new rows arrived.

    ``table`` is partitioned by patient bucket (see ``publish_keyed_mart``);
    ``encounters``, ``diagnoses`` and ``vitals`` are the sources including the
    new rows. Rows of touched patients are recomputed from them; a recomputed
    row equal to the stored one keeps its ``_loaded_at``, a new or changed one
    gets ``now``, and stored rows no longer produced are dropped. Only the
    buckets holding touched patients are rewritten, each switched to its new
    folder in one step, so a stopped update can simply be run again.
    """
    ids = touched_encounter_ids(encounters, new_encounters, new_diagnoses, new_vitals).checkpoint()
    enc = encounters.join(ids, "encounter_id", "left_semi")
    # At most ``buckets`` small integers reach the driver.
    touched = [r[0] for r in enc.select(patient_bucket(buckets)).distinct().collect()]
    # Diagnoses and readings are looked up by stay there, so those of other stays needn't be left out first.
    fresh = mart_plan.readmission_mart(enc, diagnoses, vitals, now)
    stored = spark.table(table).where(F.col(BUCKET_COLUMN).isin(touched))
    kept = stored.join(ids, "encounter_id", "left_anti")
    previous = stored.join(ids, "encounter_id", "left_semi").select(
        *[F.col(c).alias(f"__old_{c}") for c in VALUE_COLUMNS], F.col("_loaded_at").alias("__old_loaded_at"))
    # Averages and variances summed in another order differ in the last bits;
    # such a row counts as unchanged.
    doubles = {f.name for f in fresh.schema.fields if f.dataType.typeName() == "double"}
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        new_value, old_value = F.col(c), F.col(f"__old_{c}")
        if c in doubles:
            close = F.abs(new_value - old_value) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(old_value))
            same = same & (new_value.eqNullSafe(old_value) | F.coalesce(close, F.lit(False)))
        else:
            same = same & new_value.eqNullSafe(old_value)
    merged = fresh.join(previous, F.col("encounter_id") == F.col("__old_encounter_id"), "left").select(
        *VALUE_COLUMNS,
        F.when(F.col("__old_encounter_id").isNotNull() & same, F.col("__old_loaded_at"))
        .otherwise(F.col("_loaded_at")).alias("_loaded_at"))
    contents = kept.select(*mart_plan.MART_COLUMNS).unionByName(merged).withColumn(
        BUCKET_COLUMN, patient_bucket(buckets))
    replace_partitions(spark, contents, table, BUCKET_COLUMN, touched, root)
    return spark.table(table).select(*mart_plan.MART_COLUMNS)
