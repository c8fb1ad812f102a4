"""Words as the size of a text, from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
PATTERN = "[ \\t-\\r]+"


def words(text: str) -> Column:
    """The text's words: what stands between ASCII white space. Blank and null texts have none."""
    trimmed = F.btrim(F.col(text), F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, PATTERN)).otherwise(F.array().cast("array<string>"))
