import hashlib

import numpy as np
import pandas as pd
import pytest

from reelstat.operators.stability import effect_stability
from reelstat.plans.context import RatingsJob


def _half(u, m) -> bool:
    return int(hashlib.md5(f"half:{u}:{m}".encode()).hexdigest()[:8], 16) % 2 == 0


def _effects(rows: pd.DataFrame, lam: float):
    mu = rows["rating"].mean()
    r = rows["rating"] - mu
    g = r.groupby(rows["movie_id"])
    movie = pd.DataFrame({"n": g.size(), "e": g.sum() / (g.size() + lam)})
    r2 = r - rows["movie_id"].map(movie["e"])
    g = r2.groupby(rows["user_id"])
    user = pd.DataFrame({"n": g.size(), "e": g.sum() / (g.size() + lam)})
    return {"movie_id": movie, "user_id": user}


def test_effect_stability_matches_pandas(spark, sf001):
    train = RatingsJob(spark, sf001).train().select("user_id", "movie_id", "rating")
    got = {
        (r["key"], r["lam"], r["min_support"]): r
        for r in effect_stability(train, ("movie_id", "user_id"), (0.0, 4.8)).collect()
    }
    pdf = train.toPandas()
    flag = np.array([_half(u, m) for u, m in zip(pdf["user_id"], pdf["movie_id"])])
    want = {}
    for lam in (0.0, 4.8):
        a, b = _effects(pdf[flag], lam), _effects(pdf[~flag], lam)
        for key in ("movie_id", "user_id"):
            j = a[key].join(b[key], lsuffix="_a", rsuffix="_b", how="inner")
            band = (10 ** np.minimum(np.floor(np.log10(j["n_a"] + j["n_b"])), 3)).astype(int)
            for lo, part in j.groupby(band):
                want[(key, lam, lo)] = (len(part), part["e_a"].corr(part["e_b"]), ((part["e_a"] - part["e_b"]) ** 2).mean())
    assert set(got) == set(want)
    for k, (n, corr, msd) in want.items():
        assert got[k]["n_keys"] == n
        assert got[k]["mean_sq_diff"] == pytest.approx(msd, rel=1e-9)
        if n > 2 and not np.isnan(corr):
            assert got[k]["corr"] == pytest.approx(corr, rel=1e-7, abs=1e-9)


def test_halves_are_disjoint_and_cover_the_rows(spark):
    from reelstat.operators.stability import half_flag

    df = spark.createDataFrame([(u, m) for u in range(30) for m in range(7)], "user_id long, movie_id long")
    flags = {(r["user_id"], r["movie_id"]): r["h"] for r in df.select("user_id", "movie_id", half_flag().alias("h")).collect()}
    assert flags == {(u, m): _half(u, m) for u in range(30) for m in range(7)}
    assert 0 < sum(flags.values()) < len(flags)
    assert df.filter(half_flag()).count() + df.filter(~half_flag()).count() == df.count()
