"""Model jobs against a separate pandas ladder, and sketches against exact counts."""

import math

import numpy as np
import pandas as pd
import pytest

from reelstat.plans import factor_jobs, queries
from reelstat.plans.context import job_for

GRID = [4 + 0.2 * i for i in range(11)]
TAG_GRID = [13 + 0.2 * i for i in range(11)]


@pytest.fixture(scope="module")
def split(spark, sf001):
    """Train and test rows of the hash split, joined to their movies in pandas."""
    rows = queries.enrich_ratings(spark, sf001).toPandas()
    labels = queries.hash_split(spark, sf001).toPandas()
    rows = rows.merge(labels, on=["user_id", "movie_id"])
    tags = queries.parse_movies(spark, sf001).select("movie_id", "tags").toPandas()
    rows = rows.merge(tags, on="movie_id", how="left")
    # Null keys are groups of their own.
    rows["genres"] = rows["genres"].where(rows["genres"].notna(), "(none)")
    rows["release_year"] = rows["release_year"].fillna(-1)
    return rows[rows["split"] == "train"], rows[rows["split"] == "test"]


def per_tag(rows: pd.DataFrame) -> pd.DataFrame:
    out = rows.explode("tags").reset_index(drop=True)
    return out.assign(tag=out["tags"].where(out["tags"].notna(), "(none)"))


def ladder(train, test, keys, lam, expand_at=None):
    """[(rmse, n_scored, effects)] after each key."""
    mu = (per_tag(train) if expand_at == 0 else train)["rating"].mean()
    train, test = train.assign(left=train["rating"] - mu), test.assign(prediction=mu)
    steps = []
    for i, key in enumerate(keys):
        if i == expand_at:
            train, test = per_tag(train), per_tag(test)
        groups = train.groupby(key)["left"]
        effects = groups.sum() / (groups.size() + lam)
        train = train.assign(left=train["left"] - train[key].map(effects))
        test = test.assign(prediction=test["prediction"] + test[key].map(effects).astype(float))
        errors = (test["rating"] - test["prediction"]).dropna()
        steps.append((math.sqrt((errors**2).mean()), len(errors), effects))
    return steps


SWEEPS = {
    "movie_user": (queries.sweep_movie_user, ["movie_id", "user_id"], GRID, None),
    "combo": (queries.sweep_combo, ["movie_id", "user_id", "genres", "release_year", "review_week"], GRID, None),
    "tag": (queries.sweep_tag, ["movie_id", "user_id", "tag", "release_year", "review_week"], TAG_GRID, 0),
}


@pytest.mark.parametrize("name", SWEEPS)
def test_sweeps(spark, sf001, split, name):
    job, keys, grid, expand_at = SWEEPS[name]
    got = sorted(job(spark, sf001).collect())
    assert [r["lam"] for r in got] == pytest.approx(grid)
    want = [ladder(*split, keys, lam, expand_at)[-1] for lam in grid]
    assert [r["rmse"] for r in got] == pytest.approx([w[0] for w in want], rel=1e-9)
    assert [r["n_scored"] for r in got] == [w[1] for w in want]
    best = {r["sweep"]: r for r in queries.best_lambda(spark, sf001).collect()}[name]
    assert best["lam"] == pytest.approx(grid[int(np.argmin([w[0] for w in want]))])


def test_effect_histograms_hold_each_key_once(spark, sf001, split):
    plain = ladder(*split, ["movie_id", "user_id", "genres"], 0.0)
    tags = ladder(*split, ["movie_id", "user_id", "tag", "release_year", "review_week", "review_hour"], 0.0, 2)
    names = ["movie", "user", "combo", "tag", "year", "week", "hour"]
    got = queries.effect_histograms(spark, sf001).toPandas().groupby("effect")
    for name, (_, _, effects) in zip(names, plain + tags[2:], strict=True):
        bins = got.get_group(name)
        width = (effects.max() - effects.min()) / 9
        assert bins["n"].sum() == len(effects)
        assert abs(bins["bin_center"].min() - effects.min()) <= width * 0.5001
        assert abs((bins["bin_center"] * bins["n"]).sum() / len(effects) - effects.mean()) <= width * 0.5001


def test_hybrid_adds_the_factor_model_to_the_effects(spark, sf001, split):
    train, test = split
    _, (_, _, users) = steps = ladder(train, test, ["movie_id", "user_id"], 4.8)
    effects = train["rating"].mean() + test["movie_id"].map(steps[0][2]) + test["user_id"].map(users)
    vectors = {(r["side"], r["id"]): np.array(r["factors"]) for r in factor_jobs.mf_train(spark, sf001).collect()}
    dots = [
        vectors[("user", u)] @ vectors[("movie", m)] if ("user", u) in vectors and ("movie", m) in vectors else 0.0
        for u, m in zip(test["user_id"], test["movie_id"])
    ]
    got = factor_jobs.hybrid_predict(spark, sf001).first()
    assert got["n_scored"] == len(test)
    assert got["rmse"] == pytest.approx(math.sqrt(((test["rating"] - effects - dots) ** 2).mean()), rel=1e-6)


def test_final_validation_scores_the_untouched_rows(spark, sf001):
    rows = job_for(spark, sf001).nested().select("rating", "split").toPandas()
    held = rows[rows["split"] == "validation"]["rating"]
    board = {r["method"]: r for r in factor_jobs.final_validation(spark, sf001).collect()}
    mean = rows[rows["split"] != "validation"]["rating"].mean()
    assert board["mean"]["rmse"] == pytest.approx(math.sqrt(((held - mean) ** 2).mean()), rel=1e-9)
    assert board["mean"]["n_scored"] == board["hybrid"]["n_scored"] == len(held)
    gain = (board["mean"]["rmse"] - board["hybrid"]["rmse"]) / board["mean"]["rmse"]
    assert board["hybrid"]["improvement"] == pytest.approx(gain)
