"""Cleaning raw ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.ratings import valid_rating
from reelstat.functions.text import trim_unicode
from reelstat.operators.persist import lookup


#: Times up to this size fit a 64-bit integer together with the rating.
PACKED_TS = 2**58


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One valid rating per (user_id, movie_id): the latest one.

    Rows with an off-grid, null or NaN rating or a null ts are dropped.  Of
    the rest, the row with the greatest ts wins, then the higher rating, so
    exact copies collapse.  The aggregate is a hash aggregate with a map-side
    partial step; a hot movie is no hot group here because the group is the
    (user, movie) pair.
    """
    valid = ratings.filter(valid_rating(F.col("rating")) & F.col("ts").isNotNull())
    # (ts, rating) ordered as one number: ts * 16 + 2 * rating, since 2 * rating is 1..10.
    # A max over a number runs as a hash aggregate; a max over a struct would sort.
    # Times too large for that, which no clock in seconds gives, are kept by a second, slower number.
    stars, near = (F.col("rating") * 2).cast("int"), F.col("ts").between(-PACKED_TS, PACKED_TS)
    packed = F.when(near, F.col("ts") * 16 + stars)
    far = F.when(~near, (F.col("ts").cast("decimal(19,0)") * F.lit(16) + stars).cast("decimal(22,0)"))
    latest = valid.groupBy("user_id", "movie_id").agg(F.max(packed).alias("w"), F.max(far).alias("far"))
    is_far = F.col("w").isNull() | F.coalesce(F.col("far") > 0, F.lit(False))
    far_stars = F.pmod(F.col("far"), F.lit(16)).cast("int")
    return latest.select(
        "user_id",
        "movie_id",
        (F.when(is_far, far_stars).otherwise(F.pmod(F.col("w"), F.lit(16)).cast("int")) / 2).alias("rating"),
        F.when(is_far, ((F.col("far") - far_stars) / F.lit(16)).cast("long")).otherwise(F.shiftright("w", 4)).alias("ts"),
    )


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct movie ids of the catalogue."""
    return movies.select("movie_id").distinct()


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every failing ratings row with its reason, one row per row and reason.

    Reasons are 'bad_rating' (null, NaN or off the half-star grid),
    'missing_ts' and 'unknown_movie' (not in the catalogue).  A row failing
    two checks appears twice and copies of a failing row each appear.  One
    pass: a lookup of the catalogue ids, then an explode of the reasons.
    """
    known = catalogue_ids(movies).withColumn("__known", F.lit(True))
    flagged = lookup(ratings, known, "movie_id", "left", null_safe=False)
    reasons = F.array(
        F.when(~valid_rating(F.col("rating")), F.lit("bad_rating")),
        F.when(F.col("ts").isNull(), F.lit("missing_ts")),
        F.when(F.col("__known").isNull(), F.lit("unknown_movie")),
    )
    return flagged.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def passing_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows that pass all three checks of ``validate_ratings``."""
    known = catalogue_ids(movies).withColumn("__known", F.lit(True))
    ok = ratings.filter(valid_rating(F.col("rating")) & F.col("ts").isNotNull())
    kept = lookup(ok, known, "movie_id", "left", null_safe=False).filter(F.col("__known"))
    return kept.select("user_id", "movie_id", "rating", "ts")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id absent from the catalogue: its rows and distinct users."""
    orphans = ratings.join(catalogue_ids(movies), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )


def title_conflicts(movies: DataFrame) -> DataFrame:
    """Catalogue ids delivered more than once and how their copies differ."""
    return (
        movies.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("title").alias("n_titles"),
            F.countDistinct(trim_unicode(F.col("title"))).alias("n_trimmed_titles"),
            (F.countDistinct("genres") + F.max(F.col("genres").isNull().cast("long"))).alias("n_genres"),
        )
        .filter(F.col("n_rows") > 1)
    )
