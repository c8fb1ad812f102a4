"""Encounter cleaning, the index-encounter filter and the discharge split.

Raw encounters may repeat exactly, and an id may come with differing rows.
Exact repeats count once; an id carried by two differing rows is ambiguous and
is left out everywhere. Both are decided in one aggregation keyed on
``encounter_id`` whose partial (map-side) step collapses repeats early, so a
much-repeated id does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCOUNTER_COLUMNS = ["encounter_id", "patient_key", "encounter_type", "admission_type",
                     "admission_date", "discharge_date"]

# The admission type that is not assessed; compared as exact text.
ELECTIVE = "Elective"


def unambiguous_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter id whose rows are all identical; other ids dropped."""
    row = F.struct(*ENCOUNTER_COLUMNS)
    per_id = encounters.groupBy("encounter_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return per_id.where(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")


def index_encounters(encounters: DataFrame, excluded_type: str = ELECTIVE) -> DataFrame:
    """The stays being assessed: unambiguous encounters not exactly ``excluded_type``.

    The comparison is a plain inequality on the stored text, so 'elective' or
    ' Elective' are kept, and ``encounter_type`` is never tested.
    """
    return unambiguous_encounters(encounters).where(F.col("admission_type") != F.lit(excluded_type))


def discharge_split(index: DataFrame) -> DataFrame:
    """Each index stay with ``is_open`` and the time its return window starts.

    A discharged stay's window starts at discharge (even one recorded before
    admission); an open stay's starts at admission.
    """
    return index.select(
        "encounter_id", "patient_key",
        F.col("discharge_date").isNull().alias("is_open"),
        F.coalesce("discharge_date", "admission_date").alias("anchor_at"),
    )
