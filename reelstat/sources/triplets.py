"""Space-separated triplet files: 'movie_id user_id value', no header.

The movie comes first, as factorisation tools expect rows of items.  Values
are printed with Spark's shortest round-trip form of a double, so reading a
file back gives exactly the values written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPLET_SCHEMA = "movie_id bigint, user_id bigint, value double"


def write_triplets(df: DataFrame, value: str, path: str) -> None:
    """Write (movie_id, user_id, ``value``) rows as text lines at a new ``path``."""
    line = F.concat_ws(" ", F.col("movie_id").cast("string"), F.col("user_id").cast("string"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Read triplet lines with the declared schema (movie_id, user_id, value)."""
    return spark.read.schema(TRIPLET_SCHEMA).option("sep", " ").option("mode", "FAILFAST").csv(path)
