"""Stored predictions, keyed by (user_id, movie_id) so they align by key, never by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREDICTION_SCHEMA = "user_id bigint, movie_id bigint, prediction double"


def write_predictions(df: DataFrame, path: str) -> None:
    df.select("user_id", "movie_id", "prediction").write.mode("errorifexists").parquet(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path)
