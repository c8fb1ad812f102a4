"""Data-quality checks over any table.

Each check is one aggregate (or one anti-join) whose small result is the
report; no table rows reach the driver. Several checks on one table share a
single scan through ``scan_checks``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.timefns import utc_instant


def _instant(value: dt.datetime | str | Column) -> Column:
    return utc_instant(value)


def check_freshness(table: DataFrame, checked_at: dt.datetime | str | Column, column: str = "_loaded_at",
                    max_age_hours: float = 24.0) -> DataFrame:
    """Newest load time, its age in whole seconds and whether it is under ``max_age``.

    An empty table, or one whose column is all NULL, fails. An age of exactly
    ``max_age`` fails.
    """
    newest = table.agg(F.max(column).cast("timestamp").alias("newest_loaded_at"))
    age_micros = F.unix_micros(_instant(checked_at)) - F.unix_micros(F.col("newest_loaded_at"))
    return newest.select(
        "newest_loaded_at",
        F.floor(age_micros / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        (F.col("newest_loaded_at").isNotNull()
         & (age_micros < F.lit(int(max_age_hours * 3600 * 1_000_000)))).alias("passed"),
    )


def check_missing(table: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, missing_count, passed) per column; empty text is not missing."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing_count")) for c in columns
    ])).alias("r")).select("r.*")
    return stacked.withColumn("passed", F.col("missing_count") == 0)


def out_of_range(value: Column, low: float, high: float) -> Column:
    """True for a present value below ``low`` or above ``high``; bounds and NULL are valid."""
    return value.isNotNull() & ((value < F.lit(low)) | (value > F.lit(high)))


def check_range(table: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """(column_name, low, high, invalid_count, passed) per bounded column."""
    counts = table.agg(*[F.count_if(out_of_range(F.col(c), lo, hi)).alias(c) for c, (lo, hi) in bounds.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(float(lo)).alias("low"), F.lit(float(hi)).alias("high"),
                 F.col(c).cast("long").alias("invalid_count"))
        for c, (lo, hi) in bounds.items()
    ])).alias("r")).select("r.*")
    return stacked.withColumn("passed", F.col("invalid_count") == 0)


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (exact text).

    The parent's keys are looked up by hash, each once, so that a key with a
    large share of the child rows needs no memory to sort them.
    """
    parent_key = parent_key or child_key
    parents = (parent.select(F.col(parent_key).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
               .distinct().hint("shuffle_hash"))
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("__parent_key"), "left_anti"))


def check_reference(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """(orphan_count, passed): child keys absent from the parent; NULL keys skipped."""
    orphans = orphan_keys(child.select(child_key), parent, child_key, parent_key)
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_count")).withColumn(
        "passed", F.col("orphan_count") == 0)


def null_key_rows(table: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per table row and NULL key column, naming the failed column."""
    return table.select(F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in columns
    ])).alias("failed_column"), *keep).where(F.col("failed_column").isNotNull())
