"""Vectors as whole numbers, so that sums and distances are exact and the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 26


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component x, as an array of ints.

    A component of 2^26 or more stops the job with an error, since squares
    of larger ones could leave the range of exact arithmetic unseen.
    """
    def whole(x: Column) -> Column:
        large = F.floor(x.cast("double") * scale)
        return F.when(F.abs(large) < LARGEST, large.cast("int")).otherwise(
            F.raise_error(F.lit("A vector's component is too large for exact sums")).cast("int"))

    return F.transform(vector, whole)
