"""Size checks before a table is broadcast."""

import pytest
from pyspark.sql import functions as F

from reelstat.operators.persist import BROADCAST_MAX_BYTES_CONF, fits_broadcast


@pytest.fixture()
def small_limit(spark):
    spark.conf.set(BROADCAST_MAX_BYTES_CONF, "100000")
    yield
    spark.conf.unset(BROADCAST_MAX_BYTES_CONF)


def test_long_texts_and_arrays_count_with_their_true_size(spark, small_limit):
    ids = spark.range(1000)
    assert fits_broadcast(ids) and not fits_broadcast(spark.range(10_000))
    assert fits_broadcast(ids.withColumn("title", F.lit("short")))
    assert not fits_broadcast(ids.withColumn("title", F.repeat(F.lit("x"), 900)))
    assert not fits_broadcast(ids.withColumn("tags", F.array_repeat(F.lit("Drama"), 30)))
    assert fits_broadcast(ids.withColumn("title", F.lit(None).cast("string")))
    assert fits_broadcast(ids.limit(0).withColumn("tags", F.array(F.lit(1.5))))
