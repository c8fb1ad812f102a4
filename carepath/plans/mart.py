"""The analyst table: one row per index encounter with its risk features.

All four feature sets are keyed on ``encounter_id`` and joined left onto the
index stays, so the grain stays one row per index stay. Diagnoses and readings
attach by ``encounter_id`` alone; rows naming unknown stays fall away.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.timefns import utc_instant
from carepath.operators.diagnoses import dx_counts
from carepath.operators.encounters import index_encounters
from carepath.operators.returns import WINDOW_DAYS, earliest_returns
from carepath.operators.vitals import FINAL_HOURS, STAT_COLUMNS, vitals_final_24h
from carepath.sources.store import publish

MART_COLUMNS = ["patient_key", "encounter_id", "admission_date", "discharge_date", "admission_type", "dx_count",
                *STAT_COLUMNS, "is_readmitted", "days_to_readmission", "_loaded_at"]

MART_TABLE = "readmission_mart"


def as_instant(now: dt.datetime | str | Column | None) -> Column:
    """A build-time column: a given instant (text without a zone is UTC), or the current time when None."""
    if now is None:
        return F.current_timestamp()
    return utc_instant(now)


def stay_features(index: DataFrame, diagnoses: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """The index stays with what follows from stays and diagnoses alone: ``dx_count`` and ``days_to_readmission``."""
    return (index.join(dx_counts(diagnoses), "encounter_id", "left")
            .join(earliest_returns(index, diagnoses, window_days), "encounter_id", "left"))


def mart_rows(features: DataFrame, final_vitals: DataFrame, loaded_at: Column) -> DataFrame:
    """The analyst table's rows from ``stay_features`` and each stay's final vitals."""
    return features.join(final_vitals, "encounter_id", "left").select(
        "patient_key", "encounter_id", "admission_date", "discharge_date", "admission_type",
        F.coalesce(F.col("dx_count"), F.lit(0)).cast("long").alias("dx_count"),
        *STAT_COLUMNS,
        F.col("days_to_readmission").isNotNull().alias("is_readmitted"),
        F.col("days_to_readmission").cast("long").alias("days_to_readmission"),
        loaded_at.alias("_loaded_at"),
    )


def readmission_mart(encounters: DataFrame, diagnoses: DataFrame, vitals: DataFrame,
                     now: dt.datetime | str | Column | None = None,
                     window_days: int = WINDOW_DAYS, final_hours: int = FINAL_HOURS) -> DataFrame:
    """The analyst table as a DataFrame, every row stamped with ``now``."""
    index = index_encounters(encounters)
    return mart_rows(stay_features(index, diagnoses, window_days), vitals_final_24h(index, vitals, final_hours), as_instant(now))


def build_readmission_mart(spark: SparkSession, encounters: DataFrame, diagnoses: DataFrame, vitals: DataFrame,
                           now: dt.datetime | str | None = None, table: str = MART_TABLE,
                           root: str | None = None) -> DataFrame:
    """Compute the analyst table and publish it as a stored table; returns the stored rows."""
    return publish(spark, readmission_mart(encounters, diagnoses, vitals, now), table, root)
