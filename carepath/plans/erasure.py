"""Erasure of patients who withdrew their consent, from the raw tables and the analyst table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import strip_upper
from carepath.plans.mart import readmission_mart
from carepath.sources.history import VersionHistory

ANALYST_TABLE = "analyst_table"


def without_patients(rows: DataFrame, stays: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` that neither name one of ``stays`` (encounter_id) nor carry one of ``keys`` (erased_key)."""
    if "patient_key" not in rows.columns:
        return rows.join(stays, "encounter_id", "left_anti").select(*rows.columns)
    # Stays and keys are looked up for each stay and patient once; whole rows are shuffled for one join, and not sorted.
    named = rows.select("encounter_id", "patient_key").distinct()
    gone = named.join(stays, "encounter_id", "left_semi").unionByName(
        named.join(keys, strip_upper(named["patient_key"]) == keys["erased_key"], "left_semi"))
    gone = gone.select(F.col("encounter_id").alias("__stay"), F.col("patient_key").alias("__patient")).distinct()
    return rows.join(gone.hint("shuffle_hash"), F.col("encounter_id").eqNullSafe(F.col("__stay")) & F.col("patient_key").eqNullSafe(
        F.col("__patient")), "left_anti").select(*rows.columns)


def erase_patients(spark: SparkSession, tables: dict[str, VersionHistory], patient_keys: DataFrame, now: str) -> DataFrame:
    """Rewrite the stored tables without the patients, then delete every version that still holds them.

    ``tables`` are the published encounters, diagnoses, vitals and dispositions
    and the ``analyst_table`` built from them; ``patient_keys`` has a column
    patient_key, compared without regard to case and surrounding white space.
    Returns each table's row counts before and after.

    Every table is switched to its new version before the old one goes, so it
    stays readable. The encounters tell which stays to erase, so they are
    rewritten last, and an erasure that was stopped can be run again. Only
    versions published through the given histories are deleted; copies that others made are theirs to erase.
    """
    before = {name: history.versions[-1].row_count for name, history in tables.items()}
    keys = patient_keys.select(strip_upper(F.col("patient_key")).alias("erased_key")).distinct()
    encounters = spark.table(tables["encounters"].table)
    stays = encounters.join(keys, strip_upper(encounters["patient_key"]) == keys["erased_key"], "left_semi").select("encounter_id").distinct()
    kept = {}
    for name in ("diagnoses", "vitals", "dispositions"):
        kept[name] = tables[name].publish(without_patients(spark.table(tables[name].table), stays, keys), now)
    remaining = without_patients(encounters, stays, keys)
    tables[ANALYST_TABLE].publish(readmission_mart(remaining, kept["diagnoses"], kept["vitals"], now), now)
    tables["encounters"].publish(remaining, now)
    for history in tables.values():
        history.retire(keep=1)
    return spark.createDataFrame([(name, before[name], history.versions[-1].row_count) for name, history in tables.items()],
                                 "table_name string, rows_before long, rows_after long")
