"""Descriptive statistics of ratings, movies, users, genres and time.

Each statistic is a lazy aggregate: partial aggregation runs before every
shuffle, so a hot movie or user costs one partial row per partition.  Table-
wide values (a mean of counts, a maximum) are attached with a broadcast of a
one-row aggregate instead of a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.ratings import HALF_STARS, WHOLE_STARS


def attach_scalars(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the columns of a one-row ``stats`` frame to every row of ``df``.

    The row is computed once and attached as typed literals, so ``df`` keeps
    its partitioning and no join is planned; an empty ``stats`` gives nulls.
    """
    row = stats.first()
    return df.select(
        "*", *[F.lit(None if row is None else row[f.name]).cast(f.dataType).alias(f.name) for f in stats.schema.fields]
    )


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null is a group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def mean_by(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Rows and mean ``value`` per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating"))


def distinct_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """One row: the number of distinct non-null ``key`` values.

    A ``distinct`` is a hash aggregate with a partial step per partition, so
    it shuffles at most one row per value per task; several distinct
    aggregates in one ``agg`` would instead expand every row once per column.
    """
    return df.select(key).filter(F.col(key).isNotNull()).distinct().agg(F.count(F.lit(1)).alias(name))


def dataset_profile(enriched: DataFrame) -> DataFrame:
    """Ratings, distinct users, movies and genre strings, and the dense user x movie matrix size."""
    out = enriched.agg(F.count(F.lit(1)).alias("n_ratings"))
    for key, name in (("user_id", "n_users"), ("movie_id", "n_movies"), ("genres", "n_combos")):
        out = attach_scalars(out, distinct_count(enriched, key, name))
    return out.withColumn("matrix_cells", F.col("n_users") * F.col("n_movies"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    return ratings.agg(
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.mode("rating", deterministic=True).alias("mode_rating"),
    )


def star_share(ratings: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return ratings.agg(
        (F.count_if(F.col("rating").isin(*WHOLE_STARS)) / n).alias("whole_share"),
        (F.count_if(F.col("rating").isin(*HALF_STARS)) / n).alias("half_share"),
    )


def movie_activity(per_movie: DataFrame) -> DataFrame:
    """From per-movie counts: mean count, movies rated once, movies below the mean."""
    stats = per_movie.agg(F.avg("n").alias("mean_per_movie"), F.count(F.lit(1)).alias("__movies"))
    joined = attach_scalars(per_movie, stats)
    return joined.agg(
        F.first("mean_per_movie").alias("mean_per_movie"),
        F.count_if(F.col("n") == 1).alias("rated_once"),
        F.count_if(F.col("n") < F.col("mean_per_movie")).alias("below_mean"),
        (F.count_if(F.col("n") < F.col("mean_per_movie")) / F.first("__movies")).alias("below_mean_share"),
    )


def user_activity(per_user: DataFrame, low: int = 10, band: tuple[int, int] = (20, 100)) -> DataFrame:
    stats = per_user.agg(F.avg("n").alias("mean_per_user"), F.count(F.lit(1)).alias("__users"))
    joined = attach_scalars(per_user, stats)
    users = F.first("__users")
    return joined.agg(
        F.first("mean_per_user").alias("mean_per_user"),
        F.max("n").alias("max_per_user"),
        F.count_if(F.col("n") < low).alias("users_below_low"),
        (F.count_if(F.col("n") > F.col("mean_per_user")) / users).alias("share_above_mean"),
        (F.count_if(F.col("n").between(band[0], band[1])) / users).alias("share_in_band"),
    )


def band_share(means: DataFrame, kind: str, lo: float = 3.0, hi: float = 4.0) -> DataFrame:
    """Keys whose mean lies strictly inside (lo, hi), and their share of all keys."""
    inside = (F.col("mean_rating") > lo) & (F.col("mean_rating") < hi)
    return means.agg(
        F.lit(kind).alias("kind"),
        F.count_if(inside).alias("in_band"),
        (F.count_if(inside) / F.count(F.lit(1))).alias("share"),
    )


def interval_stats(df: DataFrame, key: str, extra: list[Column] | None = None) -> DataFrame:
    """Per key: n, mean rating and se = sample sd / sqrt(n) (null when n = 1)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *(extra or []),
        F.avg("rating").alias("mean_rating"),
        (F.stddev_samp("rating") / F.sqrt(F.count(F.lit(1)))).alias("se"),
    )


def tag_affinity(residuals: DataFrame, min_n: int = 1) -> DataFrame:
    """Per user and genre tag: rows, mean residual and its standard error.

    ``residuals`` holds (user_id, tags, residual) train rows after the
    additive effects; a positive mean says the user rates that tag above
    what the effects predict.  Untagged rows are left out.  The group is a
    (user, tag) pair, which holds at most one user's rows, and the
    aggregate has a map-side partial step, so a hot tag is no hot group.
    """
    rows = residuals.select("user_id", F.explode(F.col("tags")).alias("tag"), "residual")
    n = F.count(F.lit(1))
    per = rows.groupBy("user_id", "tag").agg(
        n.alias("n"),
        F.avg("residual").alias("mean_residual"),
        (F.stddev_samp("residual") / F.sqrt(n)).alias("se"),
    )
    return per.filter(F.col("n") >= min_n)


def rank_by_mean(stats: DataFrame, key: str) -> DataFrame:
    """``position`` 1 for the lowest mean, ties by key ascending with null first.

    ``stats`` is one row per key of a filtered aggregate (genre combinations
    or tags with enough support), so the global order runs over a small table.
    """
    from pyspark.sql import Window

    order = Window.orderBy(F.col("mean_rating").asc(), F.col(key).asc_nulls_first())
    return stats.withColumn("position", F.row_number().over(order))


def combo_stats(enriched: DataFrame, min_n: int = 50000) -> DataFrame:
    stats = interval_stats(enriched, "genres").filter(F.col("n") >= min_n)
    stats = stats.withColumn("lower", F.col("mean_rating") - 2 * F.col("se")).withColumn(
        "upper", F.col("mean_rating") + 2 * F.col("se")
    )
    return rank_by_mean(stats, "genres").select("genres", "n", "mean_rating", "se", "lower", "upper", "position")


def combo_means(enriched: DataFrame, combos=("Drama", "Comedy", "Drama|Romance")) -> DataFrame:
    """Mean rating of the listed genre strings (exact match), to one decimal, halves to even."""
    picked = enriched.filter(F.col("genres").isin(*combos))
    return picked.groupBy("genres").agg((F.bround(F.avg("rating"), 1) + F.lit(0.0)).alias("mean_rating"))


def tag_stats(exploded: DataFrame) -> DataFrame:
    return interval_stats(exploded, "tag", [F.countDistinct("movie_id").alias("n_movies")]).select(
        "tag", "n", "n_movies", "mean_rating", "se"
    )


def tag_intervals(stats: DataFrame, min_n: int = 50000) -> DataFrame:
    kept = stats.filter(F.col("n") >= min_n).select(
        "tag",
        "mean_rating",
        (F.col("mean_rating") - 2 * F.col("se")).alias("lower"),
        (F.col("mean_rating") + 2 * F.col("se")).alias("upper"),
    )
    return rank_by_mean(kept, "tag")


def tag_totals(stats: DataFrame, ratings: DataFrame) -> DataFrame:
    tags = stats.agg(
        F.count("tag").alias("n_tags"),
        F.sum(F.when(F.col("tag").isNotNull(), F.col("n_movies"))).alias("sum_tag_movies"),
        F.sum("n").alias("exploded_rows"),
    )
    movies = ratings.agg(F.countDistinct("movie_id").alias("n_movies"))
    return attach_scalars(tags, movies).select(
        "n_tags", F.coalesce("sum_tag_movies", F.lit(0)).alias("sum_tag_movies"), "n_movies", "exploded_rows"
    )


def top_with_ties(df: DataFrame, value: str = "n", k: int = 1) -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` (rank with ties, so maybe more rows).

    rank(x) <= k exactly when x >= the k-th largest value; that value comes
    from a distributed top-k (each partition keeps k rows), so no window
    gathers the table into one task.
    """
    kth = [r[value] for r in df.select(value).orderBy(F.col(value).desc()).limit(k).collect()]
    if not kth:
        return df.limit(0)
    return df.filter(F.col(value) >= F.lit(kth[-1]))


def peak_year_share(year_trend: DataFrame) -> DataFrame:
    total = year_trend.agg(F.sum("n").alias("__total"))
    years = year_trend.filter(F.col("release_year").isNotNull())
    top = top_with_ties(years, "n", 1)
    return attach_scalars(top, total).select("release_year", "n", (F.col("n") / F.col("__total")).alias("share"))


def top_tags_share(stats: DataFrame, k: int = 5) -> DataFrame:
    total = stats.agg(F.sum("n").alias("__total"))
    top = top_with_ties(stats.filter(F.col("tag").isNotNull()), "n", k)
    return attach_scalars(top, total).agg(
        F.count(F.lit(1)).alias("n_top_tags"), (F.sum("n") / F.first("__total")).alias("share")
    )


def period_means(year_trend: DataFrame, week_trend: DataFrame, hour_trend: DataFrame) -> DataFrame:
    """Unweighted mean of group means over fixed periods."""
    y, w, h = F.col("release_year"), F.year(F.col("review_week")), F.col("review_hour")
    years = year_trend.agg(
        F.avg(F.when(y.between(1930, 1960), F.col("mean_rating"))).alias("years_1930_1960"),
        F.avg(F.when(y >= 1980, F.col("mean_rating"))).alias("years_from_1980"),
    )
    weeks = week_trend.agg(F.avg(F.when(w.between(1995, 1998), F.col("mean_rating"))).alias("weeks_1995_1998"))
    hours = hour_trend.agg(F.avg(F.when(h.isin(0, 1), F.col("mean_rating"))).alias("hours_0_1"))
    wide = attach_scalars(attach_scalars(years, weeks), hours)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("period"), F.col(name).alias("mean_of_means"))
                    for name in ("years_1930_1960", "years_from_1980", "weeks_1995_1998", "hours_0_1")
                ]
            )
        ).alias("p")
    ).select("p.period", "p.mean_of_means")


def time_span(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.min("release_year").alias("first_release_year"),
        F.max("release_year").alias("last_release_year"),
        F.year(F.min("review_week")).alias("first_week_year"),
        F.year(F.max("review_week")).alias("last_week_year"),
    )


def first_row(enriched: DataFrame) -> DataFrame:
    """The row with the smallest user_id, then movie_id (a distributed top-1)."""
    return enriched.orderBy("user_id", "movie_id").limit(1).select("user_id", "movie_id", "title", "genres")


def movie_summary(movies: DataFrame, ratings: DataFrame, mu: float, lam: float = 4.8) -> DataFrame:
    per = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("__sum"))
    joined = movies.join(per, "movie_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        "movie_id",
        "title",
        "release_year",
        n.alias("n"),
        (F.col("__sum") / F.col("n")).alias("mean_rating"),
        F.coalesce((F.col("__sum") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(lam)), F.lit(0.0)).alias(
            "effect"
        ),
    )


def user_summary(ratings: DataFrame, user_factors: DataFrame) -> DataFrame:
    per = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    known = user_factors.select("user_id").distinct().withColumn("__k", F.lit(True))
    return per.join(known, "user_id", "left").select(
        "user_id", "n", "mean_rating", "first_ts", "last_ts", F.coalesce(F.col("__k"), F.lit(False)).alias("has_factors")
    )
