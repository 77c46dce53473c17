"""Reproducible hold-out splits.

Rows are chosen by hashes of their keys, never by ``rand`` or row position,
so a split is the same whatever the partitioning, row order or engine.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.persist import lookup
from reelstat.operators.profile import attach_scalars

KEYS = ("user_id", "movie_id")

# Shares and seeds of the two nested hold-out levels (validation, then test).
NESTED_SHARES = (0.1, 0.2)
NESTED_SEEDS = (1, 2)


def md5_bucket(salt: str, keys=KEYS, modulus: int = 10000) -> Column:
    """First 8 hex digits of md5('<salt>:<key1>:<key2>') as unsigned, mod ``modulus``."""
    text = F.concat_ws(":", F.lit(salt), *[F.col(k).cast("string") for k in keys])
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(modulus))


def hash_holdout(df: DataFrame, salt: str = "1", cut: int = 2000, modulus: int = 10000) -> Column:
    """Held-out flag: the md5 bucket of the row key is below ``cut``."""
    return md5_bucket(salt, KEYS, modulus) < cut


def unseen_flags(held: DataFrame, rest: DataFrame) -> DataFrame:
    """``held`` with booleans telling whether its user and its movie are absent from ``rest``.

    Two lookups of the distinct keys of ``rest``.  The movie side is bounded
    by the catalogue and is broadcast when it fits; the user side grows with
    the data and is matched by hash, without a shuffle if both tables are laid
    out by user.
    """
    users = rest.select("user_id").distinct().withColumn("__u", F.lit(True))
    movies = rest.select("movie_id").distinct().withColumn("__m", F.lit(True))
    flagged = lookup(held, movies, "movie_id", "left", movies.count(), null_safe=False)
    flagged = lookup(flagged, users, "user_id", "left", null_safe=False, in_place=True)
    return flagged.withColumn("user_unseen", F.col("__u").isNull()).withColumn(
        "movie_unseen", F.col("__m").isNull()
    ).drop("__u", "__m")


def cold_start_repair(df: DataFrame, held_col: str = "held") -> DataFrame:
    """Label rows 'train' or 'test' from a held-out flag, repairing cold starts.

    A held row whose user or movie has no row on the original non-held side
    returns to train, in one pass against that original side, so no row is
    lost.  Returns ``df`` with a ``split`` column (and without ``held_col``),
    laid out as ``df`` is.
    """
    flagged = unseen_flags(df, df.filter(~F.col(held_col)))
    stays = F.col(held_col) & ~F.col("user_unseen") & ~F.col("movie_unseen")
    split = F.when(stays, F.lit("test")).otherwise(F.lit("train"))
    return flagged.withColumn("split", split).drop("user_unseen", "movie_unseen", held_col)


def cold_start_rows(df: DataFrame, held_col: str = "held") -> DataFrame:
    """Held rows that must return to train, with what is missing: 'user', 'movie' or 'both'."""
    rest = df.filter(~F.col(held_col))
    held = unseen_flags(df.filter(F.col(held_col)), rest)
    missing = (
        F.when(F.col("user_unseen") & F.col("movie_unseen"), F.lit("both"))
        .when(F.col("user_unseen"), F.lit("user"))
        .when(F.col("movie_unseen"), F.lit("movie"))
    )
    return held.select("user_id", "movie_id", missing.alias("missing")).filter(F.col("missing").isNotNull())


def cold_start_share(df: DataFrame, level: str, held_col: str = "held", store=None) -> DataFrame:
    """How much of one hold-out the cold-start repair sends back to train.

    One row: held rows and those returned, held users and those with no
    row on the non-held side, held movies likewise, and the three shares.
    Users and movies are counted by one hash aggregate per key (partial
    per partition, so a hot movie is one row per task), not by distinct
    aggregates, which would expand every held row once per distinct column.
    ``store(df, name)`` writes the held rows with what they lack, so that the
    three counts don't search the ratings once each.
    """
    rest = df.filter(~F.col(held_col)).select(*KEYS)
    flags = unseen_flags(df.filter(F.col(held_col)).select(*KEYS), rest)
    if store:
        flags = store(flags, f"unseen_{level}")
    back = F.col("user_unseen") | F.col("movie_unseen")
    rows = flags.agg(F.count(F.lit(1)).alias("held_rows"), F.count_if(back).alias("returned_rows"))

    def per_key(key, flag, side):
        per = flags.groupBy(key).agg(F.max(F.col(flag).cast("int")).alias("__unseen"))
        return per.agg(
            F.count(F.lit(1)).alias(f"held_{side}"),
            F.coalesce(F.sum("__unseen"), F.lit(0)).cast("long").alias(f"returned_{side}"),
        )

    counts = attach_scalars(
        attach_scalars(rows, per_key("user_id", "user_unseen", "users")), per_key("movie_id", "movie_unseen", "movies")
    )

    def share(part, whole):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    return counts.select(
        F.lit(level).alias("level"),
        "held_rows",
        "returned_rows",
        share("returned_rows", "held_rows").alias("row_share"),
        "held_users",
        "returned_users",
        share("returned_users", "held_users").alias("user_share"),
        "held_movies",
        "returned_movies",
        share("returned_movies", "held_movies").alias("movie_share"),
    )


def hash_split(df: DataFrame, salt: str = "1", cut: int = 2000) -> DataFrame:
    """``df`` with ``split`` 'train'/'test' by the md5 hold-out and cold-start repair."""
    return cold_start_repair(df.withColumn("held", hash_holdout(df, salt, cut)))


# ---------------------------------------------------------------------------
# Exact stratified hold-out


def quantile_breaks(df: DataFrame, label: str, count: str | None = None) -> list[float]:
    """Distinct 0/25/50/75/100% quantiles of ``label`` (linear interpolation).

    ``percentile`` keeps a count per distinct value and merges partial
    results, so it scales with the number of distinct labels (ten star
    values), not with the rows.  ``count`` names a column that tells how many
    rows a row of ``df`` stands for.
    """
    each = F.col(count) if count else F.lit(1)
    qs = df.agg(F.percentile(F.col(label), [0.0, 0.25, 0.5, 0.75, 1.0], each).alias("q")).first()["q"]
    if qs is None:
        return []
    return sorted(set(float(q) for q in qs))


def stratum_of(label: Column, breaks: list[float]) -> Column:
    """Index of the right-closed stratum (b_i, b_i+1] holding ``label``; the lowest holds the minimum."""
    if len(breaks) <= 1:
        return F.lit(0)
    expr = None
    for i, b in enumerate(breaks[1:-1]):
        expr = F.when(label <= F.lit(b), F.lit(i)) if expr is None else expr.when(label <= F.lit(b), F.lit(i))
    last = len(breaks) - 2
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))


def exact_quota(p: float | str, n: int) -> int:
    """ceil(p * n) computed in decimal, so 0.07 * 100 gives 7 and not 8."""
    return int((Decimal(str(p)) * n).to_integral_value(rounding=ROUND_CEILING))


def stratified_holdout(
    df: DataFrame,
    label: str = "rating",
    p: float | str = 0.1,
    seed: int = 42,
    keys=KEYS,
    bucket_bits: int = 14,
    store=None,
) -> DataFrame:
    """``df`` with ``held``: exactly ceil(p*n) rows of each stratum of ``n`` rows.

    Each row gets a seeded 64-bit hash of its key; a stratum holds out its
    rows with the smallest hashes.  Rather than ranking a whole stratum in one
    task, one scan counts rows per label value and top ``bucket_bits`` bits of
    the hash, at most 16,384 rows per label value and task however many ratings
    there are.  That table gives the quantiles and, by running totals, the one
    bucket per stratum that reaches the quota.  Only if the quota ends inside
    that bucket are its rows ranked to find the last held hash, in a second
    scan.  The result is then a pure row-wise comparison.
    ``store(df, name)`` writes the counts, which are read three times.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    shift = 64 - bucket_bits
    hashed = df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), shift))
    values = hashed.groupBy(F.col(label).alias("__label"), "__b").agg(F.count(F.lit(1)).alias("c"))
    if store:
        values = store(values, "holdout_buckets")
    breaks = quantile_breaks(values, "__label", "c")
    tagged = hashed.withColumn("__s", stratum_of(F.col(label), breaks))
    values = values.withColumn("__s", stratum_of(F.col("__label"), breaks))
    totals = {r["__s"]: r["n"] for r in values.groupBy("__s").agg(F.sum("c").alias("n")).collect()}
    counts = values.groupBy("__s", "__b").agg(F.sum("c").alias("c"))
    quotas = {s: exact_quota(p, n) for s, n in totals.items()}
    if not quotas:
        return df.withColumn("held", F.lit(False))

    quota_col = None
    for s, q in quotas.items():
        quota_col = (
            F.when(F.col("__s") == s, F.lit(q)) if quota_col is None else quota_col.when(F.col("__s") == s, F.lit(q))
        )
    running = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    edges = (
        counts.withColumn("cum", F.sum("c").over(running))
        .withColumn("quota", quota_col)
        .filter((F.col("cum") >= F.col("quota")) & (F.col("cum") - F.col("c") < F.col("quota")))
        .select("__s", "__b", "c", (F.col("quota") - (F.col("cum") - F.col("c"))).alias("k"))
        .collect()
    )
    edge = {r["__s"]: (r["__b"], r["k"]) for r in edges}
    split = {r["__s"]: (r["__b"], r["k"]) for r in edges if r["k"] < r["c"]}

    # Rank only the rows of buckets that the quota splits (about n / 2**bucket_bits per stratum).
    in_edge = None
    for s, (b, _) in split.items():
        cond = (F.col("__s") == s) & (F.col("__b") == b)
        in_edge = cond if in_edge is None else (in_edge | cond)
    last = {}
    if in_edge is not None:
        order = Window.partitionBy("__s").orderBy("__h", *keys)
        ranked = tagged.filter(in_edge).withColumn("__r", F.row_number().over(order))
        cond = None
        for s, (_, k) in split.items():
            c = (F.col("__s") == s) & (F.col("__r") == k)
            cond = c if cond is None else (cond | c)
        for r in ranked.filter(cond).select("__s", "__h", *keys).collect():
            last[r["__s"]] = (r["__h"], *[r[k] for k in keys])

    held = F.lit(False)
    row_key = [F.col("__h"), *[F.col(k) for k in keys]]
    for s in quotas:
        if s not in edge:
            continue
        b, _ = edge[s]
        in_s = F.col("__b") <= F.lit(b)
        if s in last:
            in_s = (F.col("__b") < F.lit(b)) | ((F.col("__b") == F.lit(b)) & lex_at_most(row_key, last[s]))
        held = F.when(F.col("__s") == s, in_s).otherwise(held)
    return tagged.withColumn("held", held).drop("__s", "__h", "__b")


def lex_at_most(cols: list[Column], values) -> Column:
    """(cols) <= (values) in lexicographic order."""
    head, value = cols[0], F.lit(values[0])
    if len(cols) == 1:
        return head <= value
    return (head < value) | ((head == value) & lex_at_most(cols[1:], values[1:]))


def stratum_counts(df: DataFrame, label: str = "rating") -> DataFrame:
    """Rows and held rows per stratum of a ``stratified_holdout`` result."""
    breaks = quantile_breaks(df, label)
    return df.groupBy(stratum_of(F.col(label), breaks).alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("held")).alias("held")
    )


def nested_holdout(
    df: DataFrame,
    store=None,
    p_validation: float | str = NESTED_SHARES[0],
    p_test: float | str = NESTED_SHARES[1],
    seeds: tuple[int, int] = NESTED_SEEDS,
    label: str = "rating",
) -> DataFrame:
    """``df`` with ``split`` 'train', 'test' or 'validation'.

    Level one holds out a stratified ``p_validation`` and returns its cold
    starts to the development rows; level two does the same on the
    development rows with ``p_test`` and another seed, repairing against the
    level-two train side.  ``store(df, name)`` writes an intermediate table
    and returns it read back (identity when omitted); level two reads level
    one's written result instead of recomputing it.
    """
    store = store or (lambda frame, name: frame)
    level1 = cold_start_repair(stratified_holdout(df, label, p_validation, seeds[0], store=store))
    level1 = store(level1, "holdout_level1")
    validation = level1.filter(F.col("split") == "test").withColumn("split", F.lit("validation"))
    dev = level1.filter(F.col("split") == "train").drop("split")
    level2 = cold_start_repair(stratified_holdout(dev, label, p_test, seeds[1], store=store))
    return level2.unionByName(validation)


def check_cold_start(held: DataFrame, rest: DataFrame) -> int:
    """Number of ``held`` rows whose user or movie is absent from ``rest`` (0 when the law holds)."""
    flags = unseen_flags(held.select(*KEYS), rest.select(*KEYS))
    return flags.filter(F.col("user_unseen") | F.col("movie_unseen")).count()
