"""Per-encounter diagnosis summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Exact repeated rows once; distinct rows sharing a diagnosis_id all stay."""
    return diagnoses.distinct()


def dx_counts(diagnoses: DataFrame) -> DataFrame:
    """(encounter_id, dx_count): distinct diagnosis rows per encounter."""
    return distinct_diagnoses(diagnoses).groupBy("encounter_id").agg(F.count(F.lit(1)).alias("dx_count"))


def dx_summary(diagnoses: DataFrame) -> DataFrame:
    """(encounter_id, dx_count, diagnosis_codes) for every encounter in diagnoses.

    Codes keep case and spaces, repeats are kept, and the list is sorted by
    code point so its content does not depend on row order.
    """
    return (distinct_diagnoses(diagnoses).groupBy("encounter_id")
            .agg(F.count(F.lit(1)).alias("dx_count"),
                 F.sort_array(F.collect_list("diagnosis_code")).alias("diagnosis_codes")))


def encounter_codes(diagnoses: DataFrame) -> DataFrame:
    """Distinct (encounter_id, diagnosis_code) pairs, codes as exact text."""
    return diagnoses.select("encounter_id", "diagnosis_code").distinct()
