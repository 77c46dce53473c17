"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from reelstat.functions.ratings import RATING_GRID, valid_rating
from reelstat.functions.text import trim_unicode, split_title, tag_list
from reelstat.functions.time import review_week, review_hour, epoch_to_timestamp
from reelstat.functions.bins import bin_center
from reelstat.functions.grid import lambda_grid

__all__ = [
    "RATING_GRID",
    "valid_rating",
    "trim_unicode",
    "split_title",
    "tag_list",
    "review_week",
    "review_hour",
    "epoch_to_timestamp",
    "bin_center",
    "lambda_grid",
]
