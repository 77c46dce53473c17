"""Sketch-based aggregates with stated error bounds.

All of them merge partial results map-side, so a movie holding a large share
of the rows costs one bounded sketch per partition, never a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.profile import attach_scalars


def approx_distinct(df: DataFrame, key: str = "movie_id", value: str = "user_id", log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per ``key``.

    With 2^14 buckets the relative standard deviation is 0.65%, so a 5% error
    is more than seven of them.  Small groups are kept as lists of hashes:
    they take little memory and are all but exact.
    """
    sketch = F.hll_sketch_agg(value, log_buckets)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_users"))


def approx_quartiles(df: DataFrame, key: str = "movie_id", value: str = "rating", accuracy: int = 10000) -> DataFrame:
    """Per key: rows and Greenwald-Khanna quartiles, each an observed value.

    Rank error is at most n / ``accuracy`` (0.01% of the rows at the default).
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(key, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def heavy_hitters(df: DataFrame, key: str = "movie_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their share.

    Counting per key is a hash aggregate whose map side already collapses
    each partition to one row per distinct key, which costs no more than a
    frequency sketch here (the key space is the catalogue) and gives exact
    shares, within any stated tolerance.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    shares = attach_scalars(counts, total).select(key, (F.col("c") / F.col("__total")).alias("approx_share"))
    return shares.filter(F.col("approx_share") >= min_share)
