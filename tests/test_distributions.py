import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators.distributions import histogram_bins, histogram_width, loess, loess_band


def _brute_loess(x, y, span=0.75):
    """Direct weighted quadratic fit at each point, as the definition states it."""
    n = len(x)
    q = int(np.floor(span * n))
    out, rows = [], []
    for x0 in x:
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        u = (x - x0) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        if (w > 0).sum() < 3:
            out.append(None)
            rows.append(None)
            continue
        X = np.vstack([np.ones(n), u, u * u]).T
        XtW = X.T * w
        coef_map = np.linalg.solve(XtW @ X, XtW)
        out.append(float(coef_map[0] @ y))
        rows.append(coef_map[0])
    return out, rows


def test_loess_matches_direct_fit(spark):
    rng = np.random.default_rng(3)
    x = np.array(sorted(rng.choice(np.arange(1900, 2020), 40, replace=False)), dtype=float)
    y = 3 + 0.01 * (x - 1950) + rng.normal(0, 0.1, len(x))
    hx = np.arange(24, dtype=float)
    hy = 3.5 + 0.2 * np.sin(hx / 4)
    rows = [("year", float(a), float(b)) for a, b in zip(x, y)] + [("hour", float(a), float(b)) for a, b in zip(hx, hy)]
    df = spark.createDataFrame(rows, "series string, x double, y double")
    smooth = loess(df)
    got = {(r["series"], r["x"]): r["fitted"] for r in smooth.collect()}
    for name, xs, ys in (("year", x, y), ("hour", hx, hy)):
        want, lrows = _brute_loess(xs, ys)
        for xv, wv in zip(xs, want):
            assert got[(name, xv)] == pytest.approx(wv, abs=1e-9)
    band = {(r["series"], r["x"]): r for r in loess_band(smooth).collect()}
    want, lrows = _brute_loess(hx, hy)
    L = np.vstack(lrows)
    rss = float(((hy - L @ hy) ** 2).sum())
    sigma2 = rss / (len(hx) - 2 * np.trace(L) + np.trace(L.T @ L))
    for i, xv in enumerate(hx):
        se = np.sqrt(sigma2 * (L[i] ** 2).sum())
        assert band[("hour", xv)]["se"] == pytest.approx(se, rel=1e-6)
        assert band[("hour", xv)]["lower"] < band[("hour", xv)]["fitted"] < band[("hour", xv)]["upper"]


def test_loess_too_few_points_is_null(spark):
    df = spark.createDataFrame([("s", 1.0, 2.0), ("s", 2.0, 3.0)], "series string, x double, y double")
    assert all(r["fitted"] is None for r in loess(df).collect())


def test_histograms_sum_to_input_and_constant_column(spark):
    df = spark.createDataFrame([(v,) for v in (0.5, 1.0, 1.0, 3.5, 5.0, None)], "v double")
    h = histogram_width(df, "v", 0.25)
    assert h.agg(F.sum("n")).first()[0] == 5
    b = histogram_bins(df, "v", 10)
    assert b.agg(F.sum("n")).first()[0] == 5
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [(r["bin_center"], r["n"]) for r in histogram_bins(const, "v", 30).collect()] == [(2.0, 2)]
