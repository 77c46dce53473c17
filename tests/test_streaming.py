import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reelstat.operators.enrich import explode_tags
from reelstat.operators.profile import tag_stats
from reelstat.streaming import drops, tag_figures

SCHEMA = pa.schema(
    [("drop_id", pa.int64()), ("landed_at", pa.timestamp("us", tz="UTC")), ("line_no", pa.int32()), ("line", pa.string())]
)

# Made-up drops for the test: re-ratings, a replay, a late line and bad lines.
DROPS = {
    1: ["1::10::4::1000", "2::10::3::1000", "bad line", "3::11::5::2000"],
    2: ["1::10::2::3000", " 2::10::3::1000", "4::12::1.5::10", ""],
    3: ["1::10::5::500", "5::10::4.5::4000", "2::10::3::1000\r", "6::13::9::1"],
}


def _land(folder, ids):
    os.makedirs(folder, exist_ok=True)
    for d in ids:
        landed = dt.datetime(2016, 1, d, tzinfo=dt.timezone.utc)
        cols = {
            "drop_id": [d] * len(DROPS[d]),
            "landed_at": [landed] * len(DROPS[d]),
            "line_no": list(range(1, len(DROPS[d]) + 1)),
            "line": DROPS[d],
        }
        pq.write_table(pa.table(cols, schema=SCHEMA), f"{folder}/drop-{d:04d}.parquet")


def _all_lines(spark, folder):
    return spark.read.schema(drops.LANDED_SCHEMA).parquet(folder)


def test_a_backlog_of_small_drops_is_one_batch(spark, scratch):
    _land(f"{scratch}/landing", [1, 2, 3])
    drops.stream_rating_drops(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    assert [d for d in os.listdir(f"{scratch}/out/versions") if d.startswith("batch=")] == ["batch=0"]
    parts = f"{scratch}/parts"
    stream = drops.read_drops(spark, f"{scratch}/landing", batch_bytes=1).writeStream
    drops.run_stream(stream.foreachBatch(lambda batch, i: batch.write.parquet(f"{parts}/batch={i}")), f"{scratch}/one-by-one")
    assert len(os.listdir(parts)) == 3


def test_lost_versions_are_an_error(spark, scratch):
    base = spark.createDataFrame([(1, 10, 3.0, 2000)], "user_id long, movie_id long, rating double, ts long")
    assert drops.merged_ratings(spark, base, f"{scratch}/out").count() == 1
    spark.range(1).write.parquet(f"{scratch}/out/quarantine/batch=0")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        drops.merged_ratings(spark, base, f"{scratch}/out")


def test_a_batch_run_again_changes_nothing(spark, scratch):
    """The second checkpoint stands for a stop between a finished batch and the record of its progress."""
    base = spark.createDataFrame([(1, 10, 3.0, 2000)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(10, ["Drama"])], "movie_id long, tags array<string>")
    _land(f"{scratch}/landing", [1])
    for checkpoint in ("one", "two"):
        tag_figures.stream_tag_changes(spark, base, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/{checkpoint}")
    assert [r["n"] for r in tag_figures.tag_figures(spark, movies, f"{scratch}/out").orderBy("tag").collect()] == [1, 2]


def test_no_drops_no_figures(spark, scratch):
    base = spark.createDataFrame([(1, 10, 3.0, 2000)], "user_id long, movie_id long, rating double, ts long")
    spark.createDataFrame([], drops.LANDED_SCHEMA).write.parquet(f"{scratch}/landing")
    tag_figures.stream_tag_changes(spark, base, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")
    assert tag_figures.tag_figures(spark, base.select("movie_id", F.array().cast("array<string>").alias("tags")), f"{scratch}/out").count() == 0
