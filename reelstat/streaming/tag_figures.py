"""Genre figures kept current while drops of rating lines stream in.

Each batch writes its parsed lines and the changes they make to the sums of
each movie into a folder of its own, and enters the folder in a list once
both are complete.  A batch that runs again after a stop finds its entry and
does nothing; a folder without an entry is never read.  So no drop is lost or
counted twice, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import maintained
from reelstat.operators.persist import write_table
from reelstat.sources.lines import parse_lines, valid_view
from reelstat.streaming.drops import path_exists, read_drops, run_stream

#: Entry of the sums before the first batch.
OPENING = -1


def finished_batches(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """The folder of each finished batch."""
    if not path_exists(spark, f"{out_dir}/finished"):
        return {}
    return {r["batch"]: f"{out_dir}/{r['folder']}" for r in spark.read.parquet(f"{out_dir}/finished").collect()}


def _finish(spark: SparkSession, out_dir: str, batch: int, folder: str) -> None:
    entry = spark.createDataFrame([(batch, folder)], "batch long, folder string").coalesce(1)
    entry.write.mode("append").parquet(f"{out_dir}/finished")


def stream_tag_changes(spark: SparkSession, ratings: DataFrame, landing: str, out_dir: str, checkpoint: str, **run) -> None:
    """Take in the drops that landed since the last run and write how they change the genre figures.

    ``ratings`` is the table before all drops, the same at each run;
    ``out_dir`` and ``checkpoint`` belong together.  Bad lines stay in the
    written lines with their reason and change nothing.
    """
    if OPENING not in finished_batches(spark, out_dir):
        folder = f"opening-{uuid.uuid4().hex}"
        write_table(maintained.opening_sums(ratings), f"{out_dir}/{folder}/changes")
        _finish(spark, out_dir, OPENING, folder)

    def sink(batch: DataFrame, batch_id: int) -> None:
        finished = finished_batches(spark, out_dir)
        if batch_id in finished:
            return
        folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
        lines = write_table(parse_lines(batch), f"{out_dir}/{folder}/lines")
        earlier = [f"{path}/lines" for number, path in finished.items() if number != OPENING]
        earlier = spark.read.parquet(*earlier) if earlier else lines.limit(0)
        changes = maintained.changed_sums(ratings, valid_view(earlier), valid_view(lines))
        write_table(changes, f"{out_dir}/{folder}/changes")
        _finish(spark, out_dir, batch_id, folder)

    run_stream(read_drops(spark, landing).writeStream.foreachBatch(sink), checkpoint, **run)


def tag_figures(spark: SparkSession, movies: DataFrame, out_dir: str) -> DataFrame:
    """The genre figures after each drop taken in so far; ``movies`` is the parsed catalogue."""
    finished = finished_batches(spark, out_dir)
    changes = spark.read.parquet(*[f"{path}/changes" for path in finished.values()])
    lines = [f"{path}/lines" for number, path in finished.items() if number != OPENING]
    drops = spark.read.parquet(*lines) if lines else spark.createDataFrame([], "drop_id long")
    return maintained.tag_figures(changes, drops, movies)
