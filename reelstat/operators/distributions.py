"""Distributions (the tables behind histograms) and local regression smooths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.bins import bin_center
from reelstat.operators.profile import attach_scalars


def histogram_width(df: DataFrame, value: str, width: float, group: str | None = None) -> DataFrame:
    """Counts per right-closed bin of fixed ``width``; only non-empty bins."""
    keys = [group] if group else []
    binned = df.filter(F.col(value).isNotNull()).select(*keys, bin_center(F.col(value), F.lit(width)).alias("bin_center"))
    return binned.groupBy(*keys, "bin_center").agg(F.count(F.lit(1)).alias("n"))


def histogram_bins(df: DataFrame, value: str, bins: int, group: str | None = None) -> DataFrame:
    """Counts per bin with width (max - min) / (bins - 1) of the values (per ``group``).

    A constant column gives one bin centred on its value.  The width comes
    from a small min/max aggregate (one row per group) that is broadcast back.
    """
    keys = [group] if group else []
    vals = df.filter(F.col(value).isNotNull())
    span = vals.groupBy(*keys).agg(((F.max(value) - F.min(value)) / F.lit(bins - 1)).alias("__w"))
    joined = vals.join(F.broadcast(span), keys, "inner") if keys else attach_scalars(vals, span)
    binned = joined.select(*keys, bin_center(F.col(value), F.col("__w")).alias("bin_center"))
    return binned.groupBy(*keys, "bin_center").agg(F.count(F.lit(1)).alias("n"))


def within_limits(series: DataFrame, limits: dict[str, tuple[float, float]], y: str = "y", group: str = "series") -> DataFrame:
    """Points whose ``y`` lies inside the limits (ends included) of their series; other series stay whole."""
    keep = F.lit(True)
    for name, (low, high) in limits.items():
        keep = keep & ((F.col(group) != name) | F.col(y).between(low, high))
    return series.filter(keep)


def loess(series: DataFrame, x: str = "x", y: str = "y", group: str = "series", span: float = 0.75) -> DataFrame:
    """Local quadratic regression (tricube weights) at every point of each series.

    For n points and q = floor(span * n), the neighbourhood of x0 is its q
    nearest points; they always lie within q - 1 rows either side in x order,
    so a bounded window frame gathers them (no self-join over all pairs).  h is
    the q-th smallest distance, w = (1 - |u|^3)^3 for |u| = |x - x0| / h < 1,
    and the fit at x0 is the intercept of the weighted quadratic in u, solved
    in closed form from the weighted moments; it is null when fewer than three
    points carry weight (the quadratic is not unique).  Points without x or y
    are left out.

    Also returns the smoother-matrix diagnostics used by ``loess_band``:
    ``lev`` (the diagonal entry) and ``l2`` (the squared norm of the row).
    The series are aggregates (one point per year, week or hour), so each
    series is one window partition.
    """
    n_w = Window.partitionBy(group)
    series = series.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    counted = series.withColumn("__n", F.count(F.lit(1)).over(n_w))
    counted = counted.withColumn("__q", F.greatest(F.floor(F.col("__n") * F.lit(span)), F.lit(1)).cast("int"))
    # The frame must reach q - 1 rows either side; take the largest n of any series.
    max_n = series.groupBy(group).count().agg(F.max("count")).first()[0] or 1
    reach = max(int(max_n * span), 1)
    frame = Window.partitionBy(group).orderBy(x).rowsBetween(-reach, reach)
    nb = counted.withColumn("__nb", F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).over(frame))
    x0 = F.col(x)
    dists = F.array_sort(F.transform("__nb", lambda p: F.abs(p["x"] - x0)))
    h = F.element_at(dists, F.col("__q"))
    nb = nb.withColumn("__h", F.when(h > 0, h))

    def weight(p):
        u = (p["x"] - x0) / F.col("__h")
        return F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(F.lit(0.0))

    wu = F.transform("__nb", lambda p: F.struct(
        weight(p).alias("w"), ((p["x"] - x0) / F.col("__h")).alias("u"), p["y"].alias("y")
    ))
    nb = nb.withColumn("__wu", wu).drop("__nb")

    def moment(k, with_y=False):
        def term(p):
            t = p["w"] * F.pow(p["u"], k)
            return t * p["y"] if with_y else t

        return F.aggregate(F.transform("__wu", term), F.lit(0.0), lambda a, b: a + b)

    nb = nb.select(
        "*",
        moment(0).alias("s0"),
        moment(1).alias("s1"),
        moment(2).alias("s2"),
        moment(3).alias("s3"),
        moment(4).alias("s4"),
        moment(0, True).alias("t0"),
        moment(1, True).alias("t1"),
        moment(2, True).alias("t2"),
        F.size(F.filter("__wu", lambda p: p["w"] > 0)).alias("__k"),
    )
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    c0 = s2 * s4 - s3 * s3
    c1 = s2 * s3 - s1 * s4
    c2 = s1 * s3 - s2 * s2
    d = c0 * s0 + c1 * s1 + c2 * s2
    nb = nb.withColumns({"c0": c0, "c1": c1, "c2": c2, "d": d})
    ok = F.col("__k") >= 3
    fitted = F.when(ok, (F.col("c0") * F.col("t0") + F.col("c1") * F.col("t1") + F.col("c2") * F.col("t2")) / F.col("d"))
    lrow = F.transform(
        "__wu",
        lambda p: p["w"] * (F.col("c0") + F.col("c1") * p["u"] + F.col("c2") * p["u"] * p["u"]) / F.col("d"),
    )
    l2 = F.aggregate(F.transform(lrow, lambda v: v * v), F.lit(0.0), lambda a, b: a + b)
    return nb.select(
        group,
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
        fitted.alias("fitted"),
        F.when(ok, F.col("c0") / F.col("d")).alias("lev"),
        F.when(ok, l2).alias("l2"),
    )


def loess_band(smooth: DataFrame, group: str = "series", z: float = 1.96) -> DataFrame:
    """Pointwise band fitted +- z * se around a ``loess`` smooth.

    sigma^2 = RSS / (n - 2 tr L + tr L'L), with L the smoother matrix, and
    se(x0) = sigma * sqrt(sum_j l_j(x0)^2).
    """
    stats = smooth.groupBy(group).agg(
        F.sum(F.pow(F.col("y") - F.col("fitted"), 2)).alias("__rss"),
        F.count(F.lit(1)).alias("__n"),
        F.sum("lev").alias("__tr"),
        F.sum("l2").alias("__tr2"),
    )
    sigma = F.sqrt(F.col("__rss") / (F.col("__n") - 2 * F.col("__tr") + F.col("__tr2")))
    band = smooth.join(F.broadcast(stats), group).withColumn("se", sigma * F.sqrt(F.col("l2")))
    return band.select(
        group,
        "x",
        "y",
        "fitted",
        "se",
        (F.col("fitted") - z * F.col("se")).alias("lower"),
        (F.col("fitted") + z * F.col("se")).alias("upper"),
    )
