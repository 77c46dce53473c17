"""Parquet tables of a ratings data set.

A data set is a folder holding ``ratings``, ``movies`` and optionally
``rating_lines``, ``user_factors`` and ``movie_factors`` as Parquet.  Readers
declare the columns they use, so scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_COLUMNS = ("user_id", "movie_id", "rating", "ts")
MOVIES_COLUMNS = ("movie_id", "title", "genres")
LINES_COLUMNS = ("drop_id", "landed_at", "line_no", "line")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating rows: user_id, movie_id, rating, ts (epoch seconds)."""
    return read_table(spark, folder, "ratings", RATINGS_COLUMNS)


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as delivered: movie_id, title, genres."""
    return read_table(spark, folder, "movies", MOVIES_COLUMNS)


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text drops: drop_id, landed_at, line_no, line."""
    return read_table(spark, folder, "rating_lines", LINES_COLUMNS)


def read_user_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_factors", ("user_id", "factors"))


def read_movie_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_factors", ("movie_id", "factors"))
