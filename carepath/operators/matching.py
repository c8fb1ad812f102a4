"""The nearest row in time that belongs to someone else, within groups that may hold a third of all rows.

Looking back from a row, the nearest row of another patient is either the last
one before it or the last one of a different patient before that. Both come
from running windows over one day of a group at a time. For the days before,
each day is summed up by its last two rows of different patients. So no task
orders more than one day of a group, or three rows for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def _last_two(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``near``: the last candidate up to each row and the last before it of another patient; either may be NULL.

    Rows have ``keys``, ``at``, ``asks``, ``patient`` and ``id``; those that ask aren't candidates.
    At equal times the smaller id counts as nearer.
    """
    order = Window.partitionBy(*keys).orderBy("at", "asks", F.desc("id"))
    earlier, so_far = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.currentRow))
    candidate = F.when(~F.col("asks"), F.struct("at", "patient", "id"))
    rows = rows.withColumn("__prior", F.last(candidate, True).over(earlier))
    other = F.when(~F.col("asks") & (F.col("__prior.patient") != F.col("patient")), F.col("__prior"))
    return rows.withColumn("__other", other).withColumn("near", F.array(
        F.last(candidate, True).over(so_far), F.last("__other", True).over(so_far))).withColumn(
        "__ends", F.lead("at").over(order).isNull()).drop("__prior", "__other")


def _nearest_before(cases: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """(id, at, found): each case's nearest candidate of another patient at or before it."""
    by_day = [*keys, "day"]
    rows = cases.withColumn("asks", F.lit(True)).unionByName(candidates.withColumn("asks", F.lit(False)))
    rows = _last_two(rows.withColumn("day", F.floor(F.col("at") / DAY)), by_day)
    days = rows.where("__ends").select(*by_day, "near")
    summary = days.select(*keys, F.explode(F.array_compact("near")).alias("c")).select(*keys, "c.*", F.lit(False).alias("asks"))
    starts = days.select(*keys, (F.col("day") * DAY).alias("at"), F.lit(None).cast("string").alias("patient"),
                         F.lit("").alias("id"), F.lit(True).alias("asks"))
    before = _last_two(summary.unionByName(starts), keys).where("asks").select(
        *keys, F.floor(F.col("at") / DAY).alias("day"), F.col("near").alias("before"))
    found = F.get(F.filter(F.concat("near", "before"), lambda c: c["patient"] != F.col("patient")), F.lit(0))
    return rows.where("asks").join(before, by_day).select("id", "at", found.alias("found"))


def nearest_of_others(cases: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """(id, ``match_id``, ``micros_apart``) for each case with a candidate of another patient on the same keys.

    Both inputs have ``keys``, ``at`` (microseconds), ``patient`` and a unique ``id``. The nearest
    candidate may lie before or after the case; ties go to the smaller id. One
    candidate may serve many cases.
    """
    def turned(df: DataFrame) -> DataFrame:
        return df.withColumn("at", -F.col("at"))

    sides = _nearest_before(cases, candidates, keys).unionByName(_nearest_before(turned(cases), turned(candidates), keys))
    best = F.min(F.struct((F.col("at") - F.col("found.at")).alias("apart"), F.col("found.id").alias("id")))
    return sides.where("found IS NOT NULL").groupBy("id").agg(best.alias("best")).select(
        "id", F.col("best.id").alias("match_id"), F.col("best.apart").alias("micros_apart"))
