"""Certainty of gains, list quality, taste and retraining against direct NumPy and pandas versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators import taste
from reelstat.plans import factor_jobs, queries


def test_features_of_movies_without_tags_or_year(spark):
    rows = spark.createDataFrame([(["A", "A", "b"], 1999), (None, None), ([], 2000)], "tags array<string>, release_year int")
    assert [r[0] for r in rows.select(taste.taste_features()).collect()] == [["tag A", "tag b", "year 1999"], ["year unknown"], ["year 2000"]]
