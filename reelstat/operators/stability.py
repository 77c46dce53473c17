"""How stable fitted effects are: the same ladder fitted on two disjoint halves of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.effects import start_ladder
from reelstat.operators.splits import md5_bucket


def half_flag(salt: str = "half") -> F.Column:
    """True for about half of the rows, by an md5 hash of the (user, movie) key."""
    return md5_bucket(salt, modulus=2) == 0


def support_band(n: F.Column) -> F.Column:
    """Lower bound of the decade holding ``n``: 1, 10, 100 and so on."""
    return F.pow(F.lit(10), F.floor(F.log10(n))).cast("long")


def effect_stability(
    train: DataFrame, keys=("movie_id", "user_id"), lams=(0.0, 4.8), store=None, salt: str = "half", store_by_user=None
) -> DataFrame:
    """Agreement of effects fitted separately on two hashed halves of ``train``.

    Each half fits the ladder ``keys`` (movie, then user effects) for every
    lambda in one pass.  For each key value seen in both halves, the two
    effects are compared; per key, lambda and support band (decade of the
    key's rows in both halves) the result gives the values compared, the
    Pearson correlation of the two effects and their mean squared difference.
    Shrinkage should raise the agreement most in the lowest bands.  Effect
    tables are joined on their key (movie tables are bounded by the
    catalogue; user tables by shuffle), then one small aggregate per band.
    """
    lams = tuple(float(x) for x in lams)
    halves = []
    for name, flag in (("a", half_flag(salt)), ("b", ~half_flag(salt))):
        rows = train.filter(flag)
        state = start_ladder(rows, rows.filter(F.lit(False)), lams, list(keys), store, f"half_{name}", store_by_user=store_by_user)
        for key in keys:
            state = state.add(key, last=key == keys[-1])
        halves.append(state)
    out = None
    for s, key in enumerate(keys):
        a = halves[0].fits[s].effects
        b = halves[1].fits[s].effects
        joined = a.select(key, F.col("n").alias("n_a"), *[F.col(f"e_{i}").alias(f"a_{i}") for i in range(len(lams))]).join(
            b.select(key, F.col("n").alias("n_b"), *[F.col(f"e_{i}").alias(f"b_{i}") for i in range(len(lams))]), key
        )
        joined = joined.filter(F.col(key).isNotNull()).withColumn("min_support", support_band(F.col("n_a") + F.col("n_b")))
        for i, lam in enumerate(lams):
            ea, eb = F.col(f"a_{i}"), F.col(f"b_{i}")
            per = joined.groupBy("min_support").agg(
                F.count(F.lit(1)).alias("n_keys"),
                F.corr(ea, eb).alias("corr"),
                F.avg(F.pow(ea - eb, 2)).alias("mean_sq_diff"),
            )
            per = per.select(F.lit(key).alias("key"), F.lit(lam).alias("lam"), "min_support", "n_keys", "corr", "mean_sq_diff")
            out = per if out is None else out.unionByName(per)
    return out
