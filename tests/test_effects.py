import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators.effects import joint_effects, run_ladder, start_ladder
from reelstat.plans.context import RatingsJob

SCHEMA = "user_id long, movie_id long, rating double"
TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 2.0)]
TEST = [(1, 30, 2.0), (3, 10, 4.0), (4, 10, 5.0)]


def _frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def test_hand_sized_effects(spark):
    train, test = _frames(spark)
    state = start_ladder(train, test, (0.0, 1.0), ["movie_id", "user_id"]).add("movie_id").add("user_id")
    assert state.mu == 3.0
    movies = {r["movie_id"]: (r["e_0"], r["e_1"]) for r in state.fits[0].effects.collect()}
    assert movies[10] == pytest.approx((1.5, 1.0)) and movies[20] == pytest.approx((-0.5, -1 / 3))
    assert movies[30] == pytest.approx((-2.0, -1.0))
    users = {r["user_id"]: (r["e_0"], r["e_1"]) for r in state.fits[1].effects.collect()}
    assert users[1] == pytest.approx((0.5, 4 / 9)) and users[2] == pytest.approx((-0.25, -1 / 3))
    assert users[3] == pytest.approx((-0.5, -1 / 3))
    last = {r["lam"]: r for r in state.scores() if r["stage"] == 1}
    assert last[0.0]["rmse"] == pytest.approx(0.35355, abs=1e-5) and last[0.0]["n_scored"] == 2
    assert last[1.0]["rmse"] == pytest.approx(0.39284, abs=1e-5) and last[1.0]["n_scored"] == 2
    preds = {(r["user_id"], r["movie_id"]): r["prediction"] for r in state.predictions(1).collect()}
    assert preds[(1, 30)] == pytest.approx(22 / 9) and preds[(3, 10)] == pytest.approx(11 / 3)
    assert preds[(4, 10)] is None


def test_null_key_is_a_group_and_unseen_key_is_not_scored(spark):
    schema = "user_id long, movie_id long, rating double, release_year int, review_week int"
    train = spark.createDataFrame(
        [(1, 1, 4.0, None, 1), (2, 1, 2.0, None, 1), (3, 2, 5.0, 2000, 2), (4, 2, 3.0, 2000, 2)], schema
    )
    test = spark.createDataFrame([(5, 1, 4.0, None, 1), (6, 2, 4.0, 2000, 9)], schema)
    state = start_ladder(train, test, (0.0,), ["release_year", "review_week"]).add("release_year")
    year = {r["release_year"]: r["e_0"] for r in state.fits[0].effects.collect()}
    assert year[None] == pytest.approx(-0.5) and year[2000] == pytest.approx(0.5)
    s = state.add("review_week").scores()
    assert [r["n_scored"] for r in s] == [2, 1]


def test_explode_position_changes_the_fit(spark):
    schema = "user_id long, movie_id long, rating double, tags array<string>"
    train = spark.createDataFrame(
        [(1, 1, 5.0, ["A", "B", "C"]), (2, 1, 4.0, ["A", "B", "C"]), (3, 2, 1.0, ["A"]), (1, 2, 2.0, ["A"])], schema
    )
    test = spark.createDataFrame([(2, 2, 2.0, ["A"]), (3, 1, 4.0, ["A", "B", "C"])], schema)
    late = run_ladder(train, test, ["movie_id", "user_id", "tag"], (1.0,), 2).scores()
    early = run_ladder(train, test, ["movie_id", "user_id", "tag"], (1.0,), 0).scores()
    assert late[-1]["n_scored"] == early[-1]["n_scored"] == 4
    assert late[0]["n_scored"] == 2
    assert late[-1]["rmse"] != pytest.approx(early[-1]["rmse"])


def test_sweep_equals_separate_fits(spark, sf001):
    job = RatingsJob(spark, sf001)
    grid = (0.0, 2.5, 4.8)
    keys = ["movie_id", "user_id", "genres"]
    swept = run_ladder(job.train(), job.test(), keys, grid).scores()
    for lam in grid:
        single = run_ladder(job.train(), job.test(), keys, (lam,)).scores()
        for a in single:
            b = next(r for r in swept if r["stage"] == a["stage"] and r["lam"] == lam)
            assert b["rmse"] == pytest.approx(a["rmse"], rel=1e-12) and b["n_scored"] == a["n_scored"]


def test_zero_lambda_residuals_sum_to_zero_per_last_key(spark, sf001):
    job = RatingsJob(spark, sf001)
    state = run_ladder(job.train(), job.test(), ["movie_id", "user_id"], (0.0,))
    sums = state.residuals().groupBy("user_id").agg(F.sum("residual").alias("s"))
    assert abs(sums.agg(F.max(F.abs("s"))).first()[0]) < 1e-9


@pytest.mark.parametrize("omega", [1.0, 1.2])
def test_joint_effects_match_exact_minimiser(spark, sf001, omega):
    job = RatingsJob(spark, sf001)
    train = job.train().select("movie_id", "user_id", "rating")
    lam = 4.8
    movies, users, _ = joint_effects(train, lam, job.store, tol=1e-9, omega=omega)
    rows = train.collect()
    mu = float(np.mean([r["rating"] for r in rows]))
    mids = sorted({r["movie_id"] for r in rows})
    uids = sorted({r["user_id"] for r in rows})
    mi = {m: i for i, m in enumerate(mids)}
    ui = {u: len(mids) + i for i, u in enumerate(uids)}
    n = len(mids) + len(uids)
    a = np.eye(n) * lam
    b = np.zeros(n)
    for r in rows:
        i, j, y = mi[r["movie_id"]], ui[r["user_id"]], r["rating"] - mu
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += y
        b[j] += y
    exact = np.linalg.solve(a, b)
    got_m = {r["movie_id"]: r["effect"] for r in movies.collect()}
    got_u = {r["user_id"]: r["effect"] for r in users.collect()}
    err = max(
        max(abs(got_m[m] - exact[mi[m]]) for m in mids), max(abs(got_u[u] - exact[ui[u]]) for u in uids)
    )
    assert err < 1e-4


def test_user_tag_affinity_matches_pandas(spark, sf001):
    from reelstat.plans import queries

    got = {(r["user_id"], r["tag"]): r for r in queries.user_tag_affinity(spark, sf001).collect()}
    res = RatingsJob(spark, sf001).regularized(4.8).residuals().select("user_id", "tags", "residual").toPandas()
    rows = res.explode("tags").dropna(subset=["tags"])
    g = rows.groupby(["user_id", "tags"])["residual"]
    want = g.agg(["size", "mean", "std"])
    assert len(got) == len(want)
    for (u, t), w in want.iterrows():
        r = got[(u, t)]
        assert r["n"] == w["size"]
        assert r["mean_residual"] == pytest.approx(w["mean"], rel=1e-9, abs=1e-12)
        if w["size"] > 1:
            assert r["se"] == pytest.approx(w["std"] / np.sqrt(w["size"]), rel=1e-9, abs=1e-12)
        else:
            assert r["se"] is None


def test_joint_effects_cut_short_are_an_error(spark):
    train = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(8) for m in range(6)], "user_id long, movie_id long, rating double")
    with pytest.raises(RuntimeError, match="minimiser"):
        joint_effects(train, 4.8, max_iter=2)


def test_joint_rounds_move_no_rating_rows(spark, scratch):
    """With joins by shuffle, only partial sums and effect tables cross the network in a round."""
    plans = []

    def store(df, name):
        if name in ("joint_a_2", "joint_b_2"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(200) for m in range(5)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    # Room to broadcast the five movie effects, but not the 200 user effects.
    settings = {"reelstat.broadcast.maxBytes": "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joint_effects(train, 4.8, store)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(plans) == 2
    for plan in plans:
        lines = [line.strip(" :+-") for line in plan.splitlines()]
        for i, line in enumerate(lines):
            if line.startswith("Exchange") and "ENSURE_REQUIREMENTS" in line:
                source = next(l for l in lines[i + 1 :] if not l.startswith(("Project", "Filter")))
                assert source.startswith(("HashAggregate", "FileScan"))


def test_users_effects_move_no_movie_columns(spark, sf001):
    job = RatingsJob(spark, sf001)
    movie_columns = {"genres", "release_year", "tags"}
    assert not movie_columns & set(job.base_ladder().train.columns)
    assert movie_columns < set(job.regularized().train.columns)
    assert job.regularized().residuals().count() == job.train().count()


def test_a_grid_shuffles_ratings_without_residuals_and_writes_none_after_the_last_key(spark, sf001, monkeypatch):
    """With a limit between the sizes of both tables, movies are broadcast and users are not."""
    job = RatingsJob(spark, sf001)
    keys, grid = ["movie_id", "user_id", "review_week"], (4.0, 5.0)
    want = run_ladder(job.train(), job.test(), keys, grid)
    monkeypatch.setattr("reelstat.operators.effects.fits_broadcast", lambda table, rows: "user_id" not in table.columns)
    written = []

    def store(df, name):
        written.append(name)
        return job.store(df, name)

    got = run_ladder(job.train(), job.test(), keys, grid, store=store, label="grid")
    assert [name for name in written if "residuals" in name] == ["grid_residuals_1_user_id"]
    scores = [[(r["stage"], r["lam"], r["rmse"], r["n_scored"]) for r in state.scores()] for state in (got, want)]
    assert np.array(scores[0]) == pytest.approx(np.array(scores[1]), rel=1e-12)
    residuals = [state.residuals(1).agg(F.sum("residual"), F.sum(F.abs("residual"))).first() for state in (got, want)]
    assert tuple(residuals[0]) == pytest.approx(tuple(residuals[1]), rel=1e-9, abs=1e-6)

    written.clear()
    run_ladder(job.train(), job.test(), keys[:2], grid, store=store, label="grid")
    assert not [name for name in written if "residuals" in name]
