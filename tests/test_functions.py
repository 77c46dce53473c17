import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.functions import bin_center, lambda_grid, review_hour, review_week, split_title, tag_list, trim_unicode
from reelstat.functions.ratings import valid_rating

TITLES = [
    ("Alpha (1995)", "Alpha", 1995),
    (" Beta (cut) (2001) ", "Beta (cut)", 2001),
    ("Gamma (1990-1994)", "Gamma", 1990),
    ("Delta (2007-)", "Delta", 2007),
    ("Epsilon", "Epsilon", None),
    ("Zeta ()", "Zeta", None),
    ("Eta(1999)", "Eta(1999)", None),
    ("Theta (1999)\t", "Theta", 1999),
    (" Iota, The (2003)　", "Iota, The", 2003),
]


def test_titles(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    name, year = split_title(trim_unicode(F.col("title")))
    got = [(r[0], r[1]) for r in df.select(name, year).collect()]
    assert got == [(n, y) for _, n, y in TITLES]


WEEKS = [
    (1704585600, dt.date(2024, 1, 7)),
    (1704887999, dt.date(2024, 1, 7)),
    (1704888000, dt.date(2024, 1, 14)),
    (0, dt.date(1970, 1, 4)),
    (-43201, dt.date(1969, 12, 28)),
]


def test_review_week(spark):
    df = spark.createDataFrame([(t,) for t, _ in WEEKS], "ts long")
    got = [r[0] for r in df.select(review_week(F.col("ts"))).collect()]
    assert got == [w for _, w in WEEKS]


def test_review_hour_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (3599,), (3600,), (86399,), (-1,)], "ts long")
        assert [r[0] for r in df.select(review_hour(F.col("ts"))).collect()] == [0, 0, 1, 23, 23]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_tags(spark):
    rows = [("Drama|Crime",), ("(no genres listed)",), ("",), (None,), ("Drama| Crime|",), ("A|a|A",)]
    df = spark.createDataFrame(rows, "genres string")
    got = [r[0] for r in df.select(tag_list(F.col("genres"))).collect()]
    assert got == [["Drama", "Crime"], ["(no genres listed)"], [], [], ["Drama", "Crime"], ["A", "a"]]


def test_valid_rating(spark):
    vals = [0.5, 5.0, 3.0, 0.0, -1.0, 3.3, 4.25, 5.5, 6.0, 10.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    got = [r[0] for r in df.select(valid_rating(F.col("r"))).collect()]
    assert got == [True, True, True] + [False] * 9


@pytest.mark.parametrize(
    "value,width,center",
    [(0.125, 0.25, 0.0), (0.13, 0.25, 0.25), (0.375, 0.25, 0.25), (1.0, 0.25, 1.0), (-0.125, 0.25, -0.25), (2.0, 0.0, 2.0)],
)
def test_bins_right_closed(spark, value, width, center):
    df = spark.createDataFrame([(value, width)], "v double, w double")
    assert df.select(bin_center(F.col("v"), F.col("w"))).first()[0] == pytest.approx(center)


def test_lambda_grid_exact():
    grid = lambda_grid(4, 6, 0.2)
    assert len(grid) == 11 and grid[3] == 4.6 and grid[-1] == 6.0
    assert lambda_grid(13, 15, 0.2)[5] == 14.0


# Made-up catalogue rows for the test: copies of one id, titles with and without years.
CATALOGUE = [
    (1, "Alpha (1995)", "Drama"),
    (2, "Beta", "Comedy"),
    (3, "Gamma ()", None),
    (4, "Delta (19 95)", "Drama"),
    (5, "Epsilon (-1990)", "Drama"),
    (6, None, "Drama"),
    (7, "Zeta(2001)", "Drama"),
    (8, " Eta (2002) ", "Drama"),
    (8, "Eta", "Drama"),
    (9, "Theta (1990-1994)", "Drama"),
    (9, "Theta (1990-1994)", "Drama"),
    (10, "Iota (99999999999)", "Drama"),
]


def test_year_problems_match_the_parsed_dimension(spark):
    from reelstat.operators.catalog import parse_movies, year_problems

    movies = spark.createDataFrame(CATALOGUE, "movie_id long, title string, genres string")
    got = {r["movie_id"]: (r["title"], r["reason"]) for r in year_problems(movies).collect()}
    assert got == {
        2: ("Beta", "no_year"),
        3: ("Gamma ()", "empty_year"),
        4: ("Delta (19 95)", "bad_year"),
        5: ("Epsilon (-1990)", "empty_year"),
        6: (None, "no_title"),
        7: ("Zeta(2001)", "no_year"),
        8: ("Eta", "no_year"),
        10: ("Iota (99999999999)", "bad_year"),
    }
    no_year = {r["movie_id"] for r in parse_movies(movies).filter(F.col("release_year").isNull()).collect()}
    assert no_year == set(got)


def test_any_64_bit_time_passes(spark):
    """Times in micro- and nanoseconds are kept as they are and have no week."""
    from reelstat.functions.time import review_week
    from reelstat.operators.clean import dedupe_ratings

    times = [0, -1, 2**63 - 1, -(2**63), 1_460_000_000_000_000, 1_460_000_000_000_000_000]
    rows = [(i, 1, stars, t) for i, t in enumerate(times) for stars in (0.5, 5.0)]
    kept = dedupe_ratings(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long"))
    weeks = kept.withColumn("week", review_week(F.col("ts"))).collect()
    assert sorted((r["user_id"], r["rating"], r["ts"]) for r in weeks) == [(i, 5.0, t) for i, t in enumerate(times)]
    assert all((r["week"] is None) == (r["user_id"] > 1) for r in weeks)


def test_support_bands_have_no_upper_end(spark):
    from reelstat.operators.stability import support_band

    got = spark.createDataFrame([(n,) for n in (1, 9, 10, 999, 1000, 99_999, 100_000)], "n long").select(support_band(F.col("n")).alias("b"))
    assert [r["b"] for r in got.collect()] == [1, 1, 10, 100, 1000, 10_000, 100_000]
