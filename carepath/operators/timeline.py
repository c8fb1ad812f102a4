"""Per-patient ordering of stays that stays balanced when one patient is huge.

Ranking a patient's stays with a window partitioned by patient alone puts
every stay of that patient in one task. Here the order is computed in two
levels: a window over (patient, admission day) ranks stays inside each day,
and a much smaller per-day summary, one row per patient and day with stays,
carries the running count and the last stay of earlier days. Joining the two
gives global positions with no task holding more than one patient-day.

Counts of a patient's stays in a trailing window of days use the same idea:
stays are counted per (patient, day) first, and the window runs over those
daily counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of rows with equal times: a moment sees what comes before it.
SEEN_AT_ONCE, MOMENT, SEEN_AFTER = 0, 1, 2


def order_stays(stays: DataFrame) -> DataFrame:
    """Add stay_number, stay_count and ``prev`` (the previous stay's struct).

    Stays are ordered by admission_date, ties by encounter_id. ``prev`` holds
    encounter_id, admission_date and discharge_date of the stay just before.
    """
    day = F.col("admission_date").cast("date")
    rows = stays.withColumn("__day", day)
    local = Window.partitionBy("patient_key", "__day").orderBy("admission_date", "encounter_id")
    stay = F.struct("admission_date", "encounter_id", "discharge_date")
    rows = (rows.withColumn("__local_no", F.row_number().over(local))
            .withColumn("__local_prev", F.lag(stay).over(local)))
    days = rows.groupBy("patient_key", "__day").agg(F.count(F.lit(1)).alias("__n"), F.max(stay).alias("__last"))
    by_day = Window.partitionBy("patient_key").orderBy("__day")
    whole = Window.partitionBy("patient_key")
    days = days.select(
        "patient_key", "__day",
        F.coalesce(F.sum("__n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last").over(by_day).alias("__prev_day_last"),
        F.sum("__n").over(whole).alias("stay_count"),
    )
    joined = rows.join(days, ["patient_key", "__day"], "inner")
    return joined.select(
        *stays.columns,
        (F.col("__offset") + F.col("__local_no")).cast("long").alias("stay_number"),
        F.col("stay_count").cast("long").alias("stay_count"),
        F.coalesce("__local_prev", "__prev_day_last").alias("prev"),
    )


def with_prior_stays(rows: DataFrame, index: DataFrame, days: int = 365) -> DataFrame:
    """Add ``prior_stays`` to ``rows``: the patient's ``index`` stays admitted in the ``days`` days before.

    A stay counts when it was admitted on one of the ``days`` calendar days
    before this admission's day. Days are calendar days of ``admission_date``; stays on the same day are not
    prior to each other. Stays without a patient key or admission time have 0.
    Stays are first counted per (patient, admission day) and the running sum
    runs over those daily counts, so one window partition holds at most one
    row per admission day of a patient, however many stays that patient has.
    The counts come from ``index`` alone, so whatever was joined onto ``rows``
    is not computed twice.
    """
    day = F.unix_date(F.to_date("admission_date"))
    daily = (index.where(F.col("patient_key").isNotNull() & F.col("admission_date").isNotNull())
             .groupBy("patient_key", day.alias("__day")).agg(F.count(F.lit(1)).alias("__stays")))
    running = Window.partitionBy("patient_key").orderBy("__day").rangeBetween(-days, -1)
    prior = daily.select("patient_key", "__day",
                         F.coalesce(F.sum("__stays").over(running), F.lit(0)).alias("prior_stays"))
    return (rows.withColumn("__day", day).join(prior, ["patient_key", "__day"], "left")
            .withColumn("prior_stays", F.coalesce("prior_stays", F.lit(0)).cast("long")).drop("__day"))


def totals_at(moments: DataFrame, events: DataFrame, totals: dict[str, Column], keys: tuple[str, ...] = ("patient_key",)) -> DataFrame:
    """``moments`` with running totals of the events with the same ``keys`` up to each.

    Both carry the keys, ``at`` and ``tier``, the order at equal times. ``totals``
    maps names to sums or maxima over columns of ``events``; a moment without earlier events has nulls.
    """
    day = F.col("at").cast("date").alias("day")
    rows = moments.unionByName(events, allowMissingColumns=True).select("*", day)
    within = Window.partitionBy(*keys, "day").orderBy("at", "tier").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(*(total.alias(name) for name, total in totals.items()))
    # Summing sums and taking the largest maximum both carry totals on from day to day.
    again = {name: F.max(name) if name.startswith("last_") else F.sum(name) for name in totals}
    before = days.select(*keys, "day", *(total.over(earlier).alias(f"{name}_before") for name, total in again.items()))
    here = rows.select("*", *(total.over(within).alias(f"{name}_today") for name, total in totals.items())).where(F.col("tier") == MOMENT)
    both = {name: F.greatest(f"{name}_before", f"{name}_today") if name.startswith("last_")
            else F.coalesce(f"{name}_before", F.lit(0)) + F.coalesce(f"{name}_today", F.lit(0)) for name in totals}
    return here.join(before, [*keys, "day"]).select(*moments.columns, *(total.alias(name) for name, total in both.items()))
