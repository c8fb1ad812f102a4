"""Clean copies of the raw tables, a quarantine of the rows kept out of them, and the analyst table built from the clean ones.

An id is set aside with all its rows when any of them is at fault, so the clean
tables hold one row per id and every diagnosis and reading belongs to a clean
stay. Nothing is repaired or dropped: what is set aside stays readable, whole,
with the reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.quality import out_of_range
from carepath.plans import mart as mart_plan
from carepath.plans.checks import scan_stored_mart
from carepath.plans.readmission import BUILD_TIME, CHECK_TIME
from carepath.sources.store import publish
from carepath.sources.tables import read_clinical

KEYS = {"encounters": "encounter_id", "diagnoses": "diagnosis_id", "vitals": "vital_id"}

QUARANTINE_BAD_ROWS_SQL = """WITH e AS (SELECT encounter_id AS id, count(*) > 1 AS differ, bool_or(coalesce(discharge_date < admission_date, false)) AS ends
  FROM (SELECT DISTINCT * FROM encounters) GROUP BY 1),
clean AS (SELECT id FROM e WHERE NOT differ AND NOT ends),
d AS (SELECT diagnosis_id AS id, count(*) > 1 AS differ, bool_or(encounter_id NOT IN (SELECT id FROM clean)) AS lost
  FROM (SELECT DISTINCT * FROM diagnoses) GROUP BY 1),
v AS (SELECT vital_id AS id, count(*) > 1 AS differ, bool_or(encounter_id NOT IN (SELECT id FROM clean)) AS lost,
  bool_or(coalesce(heart_rate NOT BETWEEN 30 AND 250, false) OR coalesce(sp_02 NOT BETWEEN 50 AND 100, false)) AS odd
  FROM (SELECT DISTINCT * FROM vitals) GROUP BY 1),
every AS (
  SELECT 'encounters' AS source_table, id AS row_id, [CASE WHEN differ THEN 'conflicting_rows' END, CASE WHEN ends THEN 'ends_before_start' END] AS r FROM e
  UNION ALL SELECT 'diagnoses', id, [CASE WHEN differ THEN 'conflicting_rows' END, CASE WHEN lost THEN 'no_clean_stay' END] FROM d
  UNION ALL SELECT 'vitals', id, [CASE WHEN differ THEN 'conflicting_rows' END, CASE WHEN odd THEN 'implausible_value' END,
    CASE WHEN lost THEN 'no_clean_stay' END] FROM v)
SELECT source_table, row_id, list_filter(r, lambda x: x IS NOT NULL) AS reasons FROM every WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0"""


def ids_at_fault(rows: DataFrame, key: str, faults: dict[str, Column], clean_stays: DataFrame | None = None) -> DataFrame:
    """(key, ``reasons``) of every id to set aside, reasons in alphabetical order.

    ``faults`` are conditions on single rows. Rows that differ under one id are
    always at fault, and so are rows whose stay isn't among ``clean_stays``.
    """
    # Counting different rows needs neither sorting nor a smallest and largest row for every id.
    judged = rows.distinct().groupBy(key).agg((F.count(F.lit(1)) > 1).alias("conflicting_rows"),
                                              *(F.max(condition).alias(reason) for reason, condition in faults.items()))
    reasons = ["conflicting_rows", *faults]
    if clean_stays is not None:
        # Such rows are few, so looking for them first keeps the second join small.
        lost = rows.join(clean_stays, "encounter_id", "left_anti").select(key, F.lit(True).alias("no_clean_stay")).distinct()
        judged, reasons = judged.join(lost, key, "left"), [*reasons, "no_clean_stay"]
    found = F.array_compact(F.array(*(F.when(F.col(reason), reason) for reason in sorted(reasons))))
    return judged.select(key, found.alias("reasons")).where(F.size("reasons") > 0)


def quarantine(spark: SparkSession, encounters: DataFrame, diagnoses: DataFrame, vitals: DataFrame, now: str, checked_at: str,
               prefix: str = "clean_", warehouse: str | None = None) -> DataFrame:
    """Store the clean tables, the rows set aside, and the checked analyst table; returns (source_table, row_id, reasons).

    Tables are named ``{prefix}encounters``, ``{prefix}encounters_set_aside`` and
    so on, and ``{prefix}readmission_mart`` with ``{prefix}quality_reports``.
    """
    implausible = out_of_range(F.col("heart_rate"), 30, 250) | out_of_range(F.col("sp_02"), 50, 100)
    faults = {"encounters": {"ends_before_start": F.col("discharge_date") < F.col("admission_date")},
              "diagnoses": {}, "vitals": {"implausible_value": implausible}}
    clean, listed, stays = {}, None, None
    for name, rows in (("encounters", encounters), ("diagnoses", diagnoses), ("vitals", vitals)):
        key = KEYS[name]
        reasons = publish(spark, ids_at_fault(rows, key, faults[name], stays), f"{prefix}{name}_reasons", warehouse)
        publish(spark, rows.join(reasons, key).distinct(), f"{prefix}{name}_set_aside", warehouse)
        clean[name] = publish(spark, rows.join(reasons, key, "left_anti").distinct(), f"{prefix}{name}", warehouse)
        if name == "encounters":
            stays = clean[name].select("encounter_id")
        part = reasons.select(F.lit(name).alias("source_table"), F.col(key).alias("row_id"), "reasons")
        listed = part if listed is None else listed.unionByName(part)
    table = f"{prefix}{mart_plan.MART_TABLE}"
    mart_plan.build_readmission_mart(spark, **clean, now=now, table=table, root=warehouse)
    scan_stored_mart(spark, clean["encounters"], checked_at, table, f"{prefix}quality_reports", warehouse)
    return listed


def quarantine_bad_rows(spark: SparkSession, root: str, now: str = BUILD_TIME, checked_at: str = CHECK_TIME,
                        warehouse: str | None = None) -> DataFrame:
    """Split the raw tables into clean rows and a quarantine with reasons, and build the analyst table from the clean ones."""
    return quarantine(spark, *read_clinical(spark, root), now, checked_at, warehouse=warehouse)
