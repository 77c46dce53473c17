"""Rating values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values: 0.5 to 5 in steps of one half.
RATING_GRID = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
HALF_STARS = (0.5, 1.5, 2.5, 3.5, 4.5)


def valid_rating(col: Column) -> Column:
    """True when ``col`` is one of the half-star values; False for null and NaN.

    Halves are exact in binary floating point, so an exact ``isin`` is safe,
    and NaN never equals a grid value.
    """
    return F.coalesce(col.isin(*RATING_GRID), F.lit(False))
