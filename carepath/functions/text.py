"""Text normalization used by the profiling reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, no-break spaces and the rest.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_upper(text: Column) -> Column:
    """Text without surrounding Unicode white space, in upper case."""
    return F.upper(F.regexp_replace(text, _EDGE_SPACE, ""))
