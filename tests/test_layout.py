"""Ratings laid out by user are grouped and joined by user where they lie."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators import splits
from reelstat.operators.effects import run_ladder, start_ladder
from reelstat.operators.persist import lookup
from reelstat.plans import  queries
from reelstat.plans.context import RatingsJob


def exchanges(df) -> list[str]:
    """What the shuffles of the plan of ``df`` deal out by."""
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture()
def many_users(monkeypatch):
    """Tables of users are too large to broadcast."""
    fits = lambda table, rows=None: "user_id" not in table.columns
    monkeypatch.setattr("reelstat.operators.persist.fits_broadcast", fits)
    monkeypatch.setattr("reelstat.operators.effects.fits_broadcast", fits)


def test_splits_and_effects_shuffle_no_rating_by_user(spark, sf001, many_users):
    job = RatingsJob(spark, sf001)
    assert not [keys for keys in exchanges(splits.hash_split(job.ratings())) if "user_id" in keys]
    ladder = job.base_ladder((4.8,))
    assert exchanges(ladder.train) == exchanges(ladder.test) == []


def test_effects_are_the_same_for_any_layout(spark, sf001, many_users):
    job = RatingsJob(spark, sf001)
    keys, grid = ["movie_id", "user_id", "tag", "review_week"], (4.0, 5.0)
    got = job.ladder(keys, grid, "laid", per_tag=True).scores()
    want = run_ladder(job.train(), job.test(), keys, grid, 2, job.store, "plain", per_tag=True).scores()
    values = [[(r["stage"], r["lam"], r["rmse"], r["n_scored"]) for r in scores] for scores in (got, want)]
    assert np.array(values[0]) == pytest.approx(np.array(values[1]), rel=1e-12)


def test_a_rating_is_written_without_the_residuals_of_a_grid(spark, sf001, monkeypatch):
    """Also where the movies are too many to broadcast their effects."""
    monkeypatch.setattr("reelstat.operators.persist.fits_broadcast", lambda table, rows=None: False)
    monkeypatch.setattr("reelstat.operators.effects.fits_broadcast", lambda table, rows=None: False)
    job = RatingsJob(spark, sf001)
    written, scores = {}, []

    def store(df, name):
        written[name] = df.columns
        return job.store_by_user(df, name)

    for grid in ((4.0, 5.0, 6.0), (4.0,), (5.0,), (6.0,)):
        state = start_ladder(job.rows("train"), job.rows("test"), grid, ["movie_id", "user_id"], job.store, f"grid{len(scores)}", store_by_user=store)
        scores.append({(r["stage"], r["lam"]): (r["rmse"], r["n_scored"]) for r in state.add("movie_id").add("user_id").scores()})
    assert set(written["grid0_residuals_0_movie_id"]) == {"rating", "movie_id", "user_id", "own_n", "own_sum"}
    single = scores[1] | scores[2] | scores[3]
    assert scores[0].keys() == single.keys()
    assert all(scores[0][k] == pytest.approx(single[k], rel=1e-12) for k in single)


def test_rows_without_a_user_find_their_effect(spark, sf001, many_users):
    job = RatingsJob(spark, sf001)
    rows = spark.createDataFrame([(None, 1), (7, 2), (8, 3)], "user_id long, x int")
    table = spark.createDataFrame([(None, 0.5), (7, 1.5)], "user_id long, effect double")
    rows, table = job.store_by_user(rows, "rows"), job.store_by_user(table, "table")
    for known, nobody in ((table, 0.5), (table.filter(F.col("user_id").isNotNull()), None)):
        found = lookup(rows, known, "user_id", "left", known.count(), in_place=True)
        assert {r["x"]: r["effect"] for r in found.collect()} == {1: nobody, 2: 1.5, 3: None}
