"""Time of a rating, from epoch seconds.

Everything is integer arithmetic on epoch seconds, so the result does not
depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-01 was a Thursday; the first Sunday is epoch day 3.
FIRST_SUNDAY = 3
# Shift so that flooring rounds to the nearest Sunday: a week starts half a
# week (3.5 days) before its Sunday, i.e. 3 days + 12 h - 3 days = 12 h after
# the epoch origin shifted to that Sunday.
HALF_WEEK_SHIFT = SECONDS_PER_WEEK // 2 - FIRST_SUNDAY * SECONDS_PER_DAY
# Times whose nearest Sunday is a date of the years 1 to 9999.
FIRST_TIME, LAST_TIME = -62_135_337_600, 253_402_084_799
# The first second of the year 1 and the last of the year 9999.
YEAR_1, YEAR_9999_END = -62_135_596_800, 253_402_300_799


def epoch_to_timestamp(ts: Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(ts)


def review_week(ts: Column) -> Column:
    """Date of the Sunday 00:00 UTC nearest to ``ts``.

    A time exactly half a week from two Sundays (Wednesday 12:00) goes to the
    later Sunday.  A time that is no date of the years 1 to 9999, such as one
    given in microseconds, has no week.
    """
    dated = F.when(ts.between(FIRST_TIME, LAST_TIME), ts)
    weeks = F.floor((dated + F.lit(HALF_WEEK_SHIFT)) / F.lit(SECONDS_PER_WEEK))
    return F.date_from_unix_date((weeks * 7 + FIRST_SUNDAY).cast("int"))


def review_hour(ts: Column) -> Column:
    """Hour of the day (0 to 23, UTC) of ``ts``."""
    return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def calendar_year(ts: Column) -> Column:
    """Year (UTC) of ``ts``; null outside the years 1 to 9999."""
    dated = F.when(ts.between(YEAR_1, YEAR_9999_END), ts)
    return F.year(F.date_from_unix_date(F.floor(dated / F.lit(SECONDS_PER_DAY)).cast("int")))
