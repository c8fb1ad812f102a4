"""Final-24-hour vitals: the window end, the readings inside it and their statistics.

The high-volume table is read twice: once for the last reading time of each stay,
an aggregation whose partial step runs map-side, and once for the window join.
That join goes by stay and calendar day, with each window offered to the two
days it touches, so a stay with a large share of all readings is spread over its
days. Repeated readings are removed after the window filter, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.timefns import hours_between, sub_hours

VITAL_COLUMNS = ["vital_id", "encounter_id", "patient_key", "recorded_at", "heart_rate", "sp_02"]
FINAL_HOURS = 24

STAT_COLUMNS = ["avg_heart_rate_final_24h", "var_heart_rate_final_24h", "avg_spo2_final_24h",
                "var_spo2_final_24h", "min_spo2_final_24h"]


def last_readings(vitals: DataFrame) -> DataFrame:
    """(encounter_id, last_reading_at): latest reading time of every stay with readings."""
    return vitals.groupBy("encounter_id").agg(F.max("recorded_at").alias("last_reading_at"))


def encounter_end(index: DataFrame, vitals: DataFrame) -> DataFrame:
    """(encounter_id, last_reading_at, end_of_encounter) per index stay.

    The end is the discharge, else the last reading of any kind (both measures
    may be NULL); NULL when the stay is open and has no readings.
    """
    return (index.select("encounter_id", "discharge_date")
            .join(last_readings(vitals), "encounter_id", "left")
            .select("encounter_id", "last_reading_at",
                    F.coalesce("discharge_date", "last_reading_at").alias("end_of_encounter")))


def vitals_in_window(ends: DataFrame, vitals: DataFrame, hours: int = FINAL_HOURS) -> DataFrame:
    """Distinct readings with end - ``hours`` <= recorded_at <= end, both ends included.

    Returns all six reading columns; stays with a NULL end give no rows.
    """
    end = F.col("end_of_encounter")
    days = F.sequence(sub_hours(end, hours).cast("date"), end.cast("date"))
    windows = ends.where(end.isNotNull()).select("encounter_id", "end_of_encounter", F.explode(days).alias("__day"))
    readings = vitals.select(*VITAL_COLUMNS, F.col("recorded_at").cast("date").alias("__day"))
    in_window = (F.col("recorded_at") >= sub_hours(end, hours)) & (F.col("recorded_at") <= end)
    # The windows are looked up by hash, so the readings are neither sorted nor spilled.
    return readings.join(windows.hint("shuffle_hash"), ["encounter_id", "__day"]).where(in_window).select(*VITAL_COLUMNS).distinct()


def window_stats(window_rows: DataFrame) -> DataFrame:
    """Mean, sample variance and minimum per stay; each skips NULLs on its own."""
    return window_rows.groupBy("encounter_id").agg(
        F.avg("heart_rate").alias("avg_heart_rate_final_24h"),
        F.var_samp("heart_rate").alias("var_heart_rate_final_24h"),
        F.avg("sp_02").alias("avg_spo2_final_24h"),
        F.var_samp("sp_02").alias("var_spo2_final_24h"),
        F.min("sp_02").alias("min_spo2_final_24h"),
    )


TREND_ORIGIN = "2000-01-01 00:00:00"


def window_trends(window_rows: DataFrame) -> DataFrame:
    """Least-squares slope per hour of heart rate and SpO2 per stay, with the readings each used.

    Each measure skips its own NULLs; the slope is NULL with fewer than two
    distinct reading times. The aggregate merges partial sums, so a stay with
    millions of readings never sits in one task whole.
    """
    hours = hours_between(F.lit(TREND_ORIGIN).cast("timestamp_ntz"), F.col("recorded_at"))
    return window_rows.withColumn("__hours", hours).groupBy("encounter_id").agg(
        F.regr_slope("heart_rate", "__hours").alias("heart_rate_slope_per_hour"),
        F.count("heart_rate").alias("heart_rate_readings"),
        F.regr_slope("sp_02", "__hours").alias("spo2_slope_per_hour"),
        F.count("sp_02").alias("spo2_readings"),
    )


def vitals_final_24h(index: DataFrame, vitals: DataFrame, hours: int = FINAL_HOURS) -> DataFrame:
    """Statistics over each index stay's final ``hours`` of readings."""
    return window_stats(vitals_in_window(encounter_end(index, vitals), vitals, hours))
