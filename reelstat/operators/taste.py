"""Each user's own leaning towards genres and release years."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def taste_features() -> Column:
    """The features of a row with tags and release_year: one per distinct tag, and one for the year, a missing year included."""
    tags = F.transform(F.coalesce(F.array_distinct("tags"), F.array().cast("array<string>")), lambda tag: F.concat(F.lit("tag "), tag))
    year = F.concat(F.lit("year "), F.coalesce(F.col("release_year").cast("string"), F.lit("unknown")))
    return F.concat(F.filter(tags, lambda tag: tag.isNotNull()), F.array(year))


def _ridge(penalty: float):
    def solve(batches):
        for users in batches:
            found = []
            for rows, left in zip(users["features"], users["left"]):
                place: dict[str, int] = {}
                cells = [(i, place.setdefault(name, len(place))) for i, row in enumerate(rows) for name in row]
                matrix = np.zeros((len(rows), len(place)))
                matrix[tuple(np.array(cells).T)] = 1
                weights = np.linalg.solve(matrix.T @ matrix + penalty * np.eye(len(place)), matrix.T @ np.asarray(left))
                found.append(dict(zip(place, weights.tolist())))
            yield pd.DataFrame({"user_id": users["user_id"], "weights": found})

    return solve


def taste_weights(residuals: DataFrame, penalty: float = 4.8) -> DataFrame:
    """Per user a map from feature to weight, for rows with user_id, tags, release_year and residual.

    The weights together minimise sum (residual - sum of the row's weights)^2
    + penalty * sum of squared weights over the user's rows.  A user has one
    row per movie at most, so what is gathered per user is bounded by the
    catalogue.
    """
    rows = residuals.select("user_id", F.struct(taste_features().alias("features"), "residual").alias("row"))
    users = rows.groupBy("user_id").agg(F.collect_list("row").alias("rows"))
    users = users.select("user_id", F.col("rows.features").alias("features"), F.col("rows.residual").alias("left"))
    return users.mapInPandas(_ridge(penalty), "user_id bigint, weights map<string,double>")


def add_taste(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` (user_id, tags, release_year ...) with ``taste``, the sum of their user's weights; unknown features add 0."""
    own = lambda total, name: total + F.coalesce(F.try_element_at("weights", name), F.lit(0.0))
    return rows.join(weights, "user_id", "left").withColumn("taste", F.aggregate(taste_features(), F.lit(0.0), own)).drop("weights")
