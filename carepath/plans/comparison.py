"""Comparison stays: for each readmitted stay the most similar stay without a return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.timefns import add_days
from carepath.operators.diagnoses import dx_counts
from carepath.operators.encounters import index_encounters
from carepath.operators.matching import nearest_of_others
from carepath.operators.returns import WINDOW_DAYS, readmission_flags
from carepath.plans.readmission import INDEX_SQL
from carepath.sources.tables import read_table

ALIKE = ["encounter_type", "admission_type", "dx_count"]

MATCHED_COMPARISON_STAYS_SQL = INDEX_SQL + """, h AS (SELECT max(admission_date) AS horizon FROM encounters),
stay AS (SELECT idx.*, coalesce(dxn.n, 0) AS dx_count, is_readmitted,
    NOT is_readmitted AND coalesce(discharge_date, admission_date) + INTERVAL 30 DAY > horizon AS censored
  FROM idx JOIN flags USING (encounter_id) LEFT JOIN dxn USING (encounter_id), h),
best AS (SELECT a.encounter_id, min((abs(epoch_us(b.admission_date) - epoch_us(a.admission_date)), b.encounter_id)) AS m
  FROM stay a JOIN stay b ON a.encounter_type = b.encounter_type AND a.admission_type = b.admission_type AND a.dx_count = b.dx_count
    AND a.patient_key <> b.patient_key
  WHERE a.is_readmitted AND NOT b.is_readmitted AND NOT b.censored GROUP BY 1)
SELECT encounter_id, m[2] AS comparison_encounter_id, m[1] / 3.6e9 AS hours_apart FROM stay LEFT JOIN best USING (encounter_id) WHERE is_readmitted"""


def comparison_stays(encounters: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(encounter_id, ``comparison_encounter_id``, ``hours_apart``) per readmitted index stay.

    The comparison is another patient's stay of the same types and diagnosis
    count, followed for the whole return window without a return, whose
    admission is nearest in time. Both columns are NULL where there is none.
    """
    index = index_encounters(encounters)
    stays = index.join(readmission_flags(index, diagnoses, window_days), "encounter_id").join(
        dx_counts(diagnoses), "encounter_id", "left").select(
        "encounter_type", "admission_type", F.coalesce("dx_count", F.lit(0)).alias("dx_count"), "is_readmitted",
        (add_days(F.coalesce("discharge_date", "admission_date"), window_days) <= encounters.agg(F.max("admission_date")).scalar()).alias("followed"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("admission_date")).alias("at"),
        F.col("patient_key").alias("patient"), F.col("encounter_id").alias("id"))
    columns = [*ALIKE, "at", "patient", "id"]
    cases = stays.where("is_readmitted").select(columns)
    found = nearest_of_others(cases, stays.where("NOT is_readmitted AND followed").select(columns), ALIKE)
    return cases.select("id").join(found, "id", "left").select(
        F.col("id").alias("encounter_id"), F.col("match_id").alias("comparison_encounter_id"),
        (F.col("micros_apart") / 3.6e9).alias("hours_apart"))


def matched_comparison_stays(spark: SparkSession, root: str) -> DataFrame:
    """Give every readmitted stay the most similar stay without a return."""
    return comparison_stays(read_table(spark, root, "encounters"), read_table(spark, root, "diagnoses"))
