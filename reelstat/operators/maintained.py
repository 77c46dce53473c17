"""Figures per genre tag kept as sums of signed changes.

A drop of rating lines adds ratings and replaces others.  Both are changes of
sums: a new rating adds its stars, a replaced one takes its stars away.  Sums
of whole numbers don't depend on the order in which they are made, so a drop
that arrives after a later one corrects the figures of both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.merge import versions
from reelstat.operators.persist import lookup

PAIR = ("user_id", "movie_id")
#: Rows, half stars and squared half stars: all that a mean and its error need.
SUMS = ("n", "halves", "squares")


def _sums(rating: Column) -> list[Column]:
    halves = (rating * 2).cast("long")
    return [rating.isNotNull().cast("long"), F.coalesce(halves, F.lit(0)), F.coalesce(halves * halves, F.lit(0))]


def opening_sums(ratings: DataFrame) -> DataFrame:
    """The sums per movie before the first drop, under a null drop_id."""
    sums = [F.sum(s).alias(name) for s, name in zip(_sums(F.col("rating")), SUMS)]
    return ratings.groupBy("movie_id").agg(*sums).select("movie_id", F.lit(None).cast("long").alias("drop_id"), *SUMS)


def changed_sums(ratings: DataFrame, earlier: DataFrame, lines: DataFrame) -> DataFrame:
    """How ``lines`` change the sums of each movie at each drop: movie_id, drop_id, n, halves, squares.

    ``ratings`` is the table before all drops, ``earlier`` the valid lines
    taken in so far.  Of both only the pairs of user and movie that
    ``lines`` touch are looked at.  For such a pair the rating that holds
    after each drop is found with and without ``lines``; the change is the
    difference.  A window holds the versions of one pair, never those of a
    whole movie.
    """
    new = versions(ratings.limit(0), lines)
    known = versions(ratings, earlier).join(new.select(*PAIR).distinct(), list(PAIR), "left_semi")
    rows = known.withColumn("known", F.col("v")).unionByName(new.withColumn("known", F.lit(None).cast(known.schema["v"].dataType)))
    at = F.struct("v.src", "v.drop_id").alias("at")
    states = rows.repartition(*PAIR).groupBy(*PAIR, at).agg(F.max("v").alias("v"), F.max("known").alias("known"))

    order = Window.partitionBy(*PAIR).orderBy("at")
    after = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    held = [(1, F.max("v").over(after)), (-1, F.max("v").over(before)), (-1, F.max("known").over(after)), (1, F.max("known").over(before))]
    states = states.select("movie_id", "at", *[version["rating"].alias(f"r{i}") for i, (_, version) in enumerate(held)])
    signed = [[sign * s for s in _sums(F.col(f"r{i}"))] for i, (sign, _) in enumerate(held)]
    changes = [F.sum(reduce(Column.__add__, parts)).alias(name) for parts, name in zip(zip(*signed), SUMS)]
    per_drop = states.filter("at.src = 1").groupBy("movie_id", F.col("at.drop_id").alias("drop_id")).agg(*changes)
    return per_drop.filter("n != 0 or halves != 0 or squares != 0")


def tag_figures(changes: DataFrame, drops: DataFrame, movies: DataFrame) -> DataFrame:
    """The figures of every tag after every drop: drop_id, tag, n, n_movies, mean_rating, se.

    ``changes`` holds all opening and changed sums, ``drops`` the drop_id of
    each drop, also of those that changed nothing.  A tag's figures hold from
    the drop that changed them until the next that does.  Ratings of movies
    that have no tag or aren't in ``movies`` count under a null tag.
    """
    per_movie = changes.groupBy("movie_id", "drop_id").agg(*[F.sum(s).alias(s) for s in SUMS])
    # A rated movie stays rated, so it is new where all its ratings so far came with this drop.
    so_far = Window.partitionBy("movie_id").orderBy(F.col("drop_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    per_movie = per_movie.withColumn("n_movies", ((F.col("n") > 0) & (F.sum("n").over(so_far) == F.col("n"))).cast("long"))
    tagged = lookup(per_movie, movies.select("movie_id", "tags"), "movie_id", "left", null_safe=False)
    # A tag named twice counts a rating twice but its movie once.
    first = F.posexplode_outer("tags").alias("place", "tag")
    tagged = tagged.select("drop_id", *SUMS, "n_movies", "tags", first)
    again = F.coalesce(F.array_position("tags", F.col("tag")) <= F.col("place"), F.lit(False))
    tagged = tagged.withColumn("n_movies", F.when(again, F.lit(0)).otherwise(F.col("n_movies")))

    # One row per drop: numbers that tell which drops lie between two changes.
    numbered = drops.select("drop_id").distinct().withColumn("place", F.row_number().over(Window.orderBy("drop_id")))
    end = numbered.count() + 1
    sums = (*SUMS, "n_movies")
    per_tag = tagged.groupBy("tag", "drop_id").agg(*[F.sum(s).alias(s) for s in sums])
    per_tag = lookup(per_tag, numbered, "drop_id", "left", null_safe=False)
    per_tag = per_tag.withColumn("place", F.coalesce("place", F.lit(0)))
    order = Window.partitionBy("tag").orderBy("place")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    held = per_tag.select(
        "tag", *[F.sum(s).over(running).alias(s) for s in sums],
        F.greatest("place", F.lit(1)).alias("start"), (F.lead("place", 1, end).over(order) - 1).alias("stop"),
    )
    held = held.filter("start <= stop and n > 0").withColumn("place", F.explode(F.sequence("start", "stop")))

    n, halves = F.col("n"), F.col("halves").cast("decimal(19,0)")
    spread = (n.cast("decimal(19,0)") * F.col("squares").cast("decimal(19,0)") - halves * halves).cast("double")
    return held.join(numbered, "place").select(
        "drop_id", "tag", "n", "n_movies", (F.col("halves") / 2 / n).alias("mean_rating"),
        F.when(n > 1, F.sqrt(spread / 4 / n / (n - 1) / n)).alias("se"),
    )
