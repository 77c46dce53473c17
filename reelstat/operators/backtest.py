"""Forward tests: effects fitted on all earlier years, scored on the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.time import calendar_year
from reelstat.operators.persist import sized

SCHEMA = "year int, n_train bigint, n_scored bigint, n_new_users bigint, mean_rmse double, rmse double"


def yearly_backtest(ratings: DataFrame, lam: float = 4.8, store=None) -> DataFrame:
    """For every year but the first: errors of shrunken movie and user effects of all earlier years.

    A movie or user without earlier rows adds 0, so every row is scored.  Rows
    whose time is in no year from 1 to 9999 are left out.

    All years are fitted together.  Movie totals as of each year are running
    sums over one row per movie and year.  A user's effect is needed only in
    years in which the user rates, so a rating is repeated once for each later
    year its user is active in, not for each later year of the data.
    """
    store = store or (lambda df, name: df)
    spark = ratings.sparkSession
    dated = ratings.select("user_id", "movie_id", "rating", calendar_year(F.col("ts")).alias("year"))
    rows = store(dated.filter(F.col("year").isNotNull()), "backtest_rows")

    folds, n, total = [], 0, 0.0
    per_year = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    for r in per_year.orderBy("year").collect():
        if n:
            folds.append((r["year"], n, total / n))
        n, total = n + r["n"], total + r["total"]
    if not folds:
        return spark.createDataFrame([], SCHEMA)
    # At most one row per calendar year.
    years = F.broadcast(spark.createDataFrame(folds, "year int, n_train bigint, mu double"))

    movie_effects = store(_movie_effects(rows, years, F.array(*[F.lit(f[0]) for f in folds]), lam), "backtest_movies")
    movies = sized(movie_effects)

    active = rows.select("user_id", "year").distinct()
    earlier = rows.withColumnRenamed("year", "rated").join(active, "user_id").filter(F.col("year") > F.col("rated"))
    left = F.col("rating") - F.col("mu") - F.col("movie_effect")
    user_effects = (
        earlier.join(years, "year")
        .join(movies, ["movie_id", "year"])
        .groupBy("user_id", "year")
        .agg((F.sum(left) / (F.count(F.lit(1)) + F.lit(lam))).alias("user_effect"))
    )
    user_effects = store(user_effects, "backtest_users")

    scored = rows.join(years, "year").join(movies, ["movie_id", "year"], "left").join(user_effects, ["user_id", "year"], "left")
    prediction = F.col("mu") + F.coalesce("movie_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))
    errors = scored.groupBy("year").agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mu"), 2))).alias("mean_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - prediction, 2))).alias("rmse"),
    )
    arrivals = active.groupBy("user_id").agg(F.min("year").alias("year")).groupBy("year").agg(F.count(F.lit(1)).alias("new"))
    return errors.join(arrivals, "year", "left").select(
        "year", "n_train", "n_scored", F.coalesce("new", F.lit(0)).alias("n_new_users"), "mean_rmse", "rmse"
    )


def _movie_effects(rows: DataFrame, years: DataFrame, fold_years: Column, lam: float) -> DataFrame:
    """(movie_id, year, movie_effect) for each scored year after a movie's first ratings."""
    rated = rows.groupBy("movie_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    first = rated.groupBy("movie_id").agg(F.min("year").alias("first"))
    later = first.select("movie_id", F.explode(F.filter(fold_years, lambda y: y > F.col("first"))).alias("year"))
    steps = rated.unionByName(later.withColumns({"n": F.lit(0).cast("long"), "total": F.lit(0.0)}))
    steps = steps.groupBy("movie_id", "year").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.partitionBy("movie_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    known = steps.select("movie_id", "year", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    effect = (F.col("total") - F.col("n") * F.col("mu")) / (F.col("n") + F.lit(lam))
    return known.filter("n > 0").join(years, "year").select("movie_id", "year", effect.alias("movie_effect"))
