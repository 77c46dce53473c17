"""Forecast jobs against direct pandas and NumPy computations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from reelstat.operators import backtest, figures
from reelstat.operators.distributions import loess, within_limits
from reelstat.operators.effects import fit_additive
from reelstat.plans import  queries

LAM = 4.8


def additive(train: pd.DataFrame, lam: float = LAM):
    """mu, movie effects and user effects as pandas series."""
    mu = train["rating"].mean()
    r = train["rating"] - mu
    g = r.groupby(train["movie_id"])
    movies = g.sum() / (g.size() + lam)
    r = r - train["movie_id"].map(movies)
    g = r.groupby(train["user_id"])
    return mu, movies, g.sum() / (g.size() + lam)


def root_mean_square(x) -> float:
    return float(np.sqrt(np.mean(np.square(x))))


def test_unseen_is_null_or_zero(spark):
    train = spark.createDataFrame([(1, 1, 4.0), (2, 1, 2.0)], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError, match="unseen"):
        fit_additive(train).prediction("mean")


def test_backtest_without_dated_or_earlier_rows_is_empty(spark):
    schema = "user_id long, movie_id long, rating double, ts long"
    one_year = spark.createDataFrame([(1, 1, 4.0, 10), (1, 2, 3.0, 2**62)], schema)
    assert backtest.yearly_backtest(one_year).count() == 0
    assert backtest.yearly_backtest(one_year.limit(0)).count() == 0


def test_points_outside_the_limits_do_not_move_the_smooth(spark):
    points = [("a", float(i), 3.0 + 0.01 * i * i) for i in range(12)]
    schema = "series string, x double, y double"
    clean = spark.createDataFrame(points, schema)
    noisy = spark.createDataFrame(points + [("a", 4.5, 99.0), ("a", 7.5, -5.0)], schema)
    want = sorted(loess(clean).select("x", "fitted").collect())
    assert sorted(loess(within_limits(noisy, {"a": (3.0, 5.0)})).select("x", "fitted").collect()) == want
    assert within_limits(noisy, {"b": (0.0, 1.0)}).count() == len(points) + 2


def test_figures_as_text():
    assert figures.count_text(1234567) == "1,234,567" and figures.count_text(None) is None
    assert figures.ratio_text(4, 5, 1, percent=True) == "80.0%"
    assert [figures.ratio_text(n, 2) for n in (1, 3, 5)] == ["0", "2", "2"]
    assert figures.ratio_text(7, 2, 3, trim=True) == "3.5" and figures.ratio_text(6, 2, 3, trim=True) == "3"
    assert figures.ratio_text(10, 1, 0, trim=True) == "10" and figures.ratio_text(1, 0) is None
    assert figures.share_text(0.125, 8) == "12%" and figures.share_text(0.375, 8) == "38%"


def test_report_figures_repeat_their_sources(spark, sf001):
    got = {r["figure"]: r["value"] for r in queries.report_figures(spark, sf001).collect()}
    size = queries.dataset_profile(spark, sf001).first()
    assert len(got) == 23
    assert got["dataset_profile.n_ratings"] == f"{size['n_ratings']:,}"
    assert got["star_share.half_share"] == f"{100 * queries.star_share(spark, sf001).first()['half_share']:.1f}%"
    assert got["rating_summary.mean_rating"] == f"{queries.rating_summary(spark, sf001).first()['mean_rating']:.3f}".rstrip("0")


def test_points_without_place_or_value_do_not_move_the_smooth(spark):
    points = [("a", float(i), 3.0 + 0.01 * i * i) for i in range(12)]
    schema = "series string, x double, y double"
    want = sorted(loess(spark.createDataFrame(points, schema)).select("x", "fitted").collect())
    undated = spark.createDataFrame([*points, ("a", None, 4.0), ("a", 3.5, None)], schema)
    assert sorted(loess(undated).select("x", "fitted").collect()) == want
