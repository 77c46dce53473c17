"""Histogram bins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value this close (relative to the width) to a bin edge counts as on it.
EDGE_TOLERANCE = 1e-8


def bin_index(value: Column, width: Column) -> Column:
    """Index k of the right-closed bin ((k - 0.5)w, (k + 0.5)w] holding ``value``."""
    return F.ceil(value / width - F.lit(0.5) - F.lit(EDGE_TOLERANCE))


def bin_center(value: Column, width: Column) -> Column:
    """Centre k*w of the bin holding ``value``; the value itself when w is 0."""
    return F.when(width == 0, value).otherwise(bin_index(value, width) * width)
