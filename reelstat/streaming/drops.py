"""Streaming jobs over drops of raw rating lines landing in a folder.

Drops land as Parquet files (drop_id, landed_at, line_no, line) in a landing
folder; the file source picks them up oldest first.  Drops that landed since
the last micro-batch are taken in together, up to a number of bytes, so a
backlog of many small drops doesn't cost a batch each.
Progress lives in a checkpoint folder, so a stopped job restarts where it
left off.  Every sink is idempotent per batch id (a batch re-run after a
failure overwrites its own output), and every result is order-independent,
so stops, restarts and drop grouping do not change the final tables.

* ``stream_rating_drops`` keeps the ratings table upserted, merge-on-read:
  each batch appends its valid lines as a new version set and quarantines
  bad lines; the current table is the base table merged with all versions by
  the latest-wins rule (``merged_ratings``), and ``compact`` folds the
  versions into a new base.
* ``stream_weekly_means`` and ``stream_movie_counts`` keep aggregates
  current: lines whose trimmed text was already seen are dropped by a
  streaming de-duplication whose state lives in the state store (RocksDB
  when configured), then grouped; the aggregates (one row per week or
  movie) are snapshotted per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.text import trim_unicode
from reelstat.functions.time import review_week
from reelstat.operators.merge import merge_latest
from reelstat.sources.lines import parse_lines, quarantine_view, valid_view

LANDED_SCHEMA = "drop_id bigint, landed_at timestamp, line_no int, line string"
#: Bytes of landed files in a micro-batch; a larger drop is a batch of its own.
BATCH_BYTES = 256 * 1024 * 1024
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_drops(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The landing folder as a stream, about ``batch_bytes`` of files per micro-batch, oldest first."""
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def run_stream(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


# ---------------------------------------------------------------------------
# Upserting the ratings table


def stream_rating_drops(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, **run) -> None:
    """Validate each drop, quarantine its bad lines and append its valid lines as versions.

    Output under ``out_dir``: ``versions/batch=<id>`` (valid typed lines) and
    ``quarantine/batch=<id>``.  Re-running a batch overwrites the same
    folders, so each drop lands exactly once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        valid_view(parsed).write.mode("overwrite").parquet(f"{out_dir}/versions/batch={batch_id}")
        quarantine_view(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    run_stream(read_drops(spark, landing).writeStream.foreachBatch(sink), checkpoint, **run)


def path_exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def merged_ratings(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """The current ratings table: ``base`` merged with every streamed version (latest wins).

    Before the first batch that is ``base`` itself.  Each batch also writes a
    quarantine, so versions missing beside one were lost, which is an error.
    """
    if not path_exists(spark, f"{out_dir}/versions") and not path_exists(spark, f"{out_dir}/quarantine"):
        return base.select("user_id", "movie_id", "rating", "ts")
    return merge_latest(base, spark.read.parquet(f"{out_dir}/versions").drop("batch"))


def compact(spark: SparkSession, base: DataFrame, out_dir: str, new_base_path: str) -> DataFrame:
    """Write the merged table as a new base at ``new_base_path`` and return it."""
    merged_ratings(spark, base, out_dir).write.mode("errorifexists").parquet(new_base_path)
    return spark.read.parquet(new_base_path)


# ---------------------------------------------------------------------------
# Running aggregates


def _first_seen_valid(stream: DataFrame) -> DataFrame:
    """Valid lines, each distinct trimmed text once (first appearance kept)."""
    texts = stream.withColumn("text", trim_unicode(F.col("line"))).dropDuplicates(["text"])
    parsed = parse_lines(texts)
    return parsed.filter(F.col("valid"))


def _snapshot_sink(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return sink


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The last batch's snapshot of a complete-mode aggregate."""
    snaps = spark.read.parquet(out)
    last = snaps.agg(F.max("batch").alias("batch"))
    return snaps.join(F.broadcast(last), "batch").drop("batch")


def stream_weekly_means(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, **run) -> None:
    """Weekly counts and rating sums over first-seen valid lines, late lines included."""
    use_rocksdb_state(spark)
    lines = _first_seen_valid(read_drops(spark, landing))
    weekly = lines.groupBy(review_week(F.col("ts")).alias("review_week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
    )
    writer = weekly.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(f"{out_dir}/weekly"))
    run_stream(writer, checkpoint, **run)


def weekly_means(spark: SparkSession, out_dir: str) -> DataFrame:
    snap = latest_snapshot(spark, f"{out_dir}/weekly")
    return snap.select("review_week", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def stream_movie_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, **run) -> None:
    """Per movie: first-seen valid lines, and distinct raters (two de-duplicating queries)."""
    use_rocksdb_state(spark)
    lines = _first_seen_valid(read_drops(spark, landing))
    per_movie = lines.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"))
    w1 = per_movie.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(f"{out_dir}/lines"))
    run_stream(w1, f"{checkpoint}/lines", **run)

    valid = parse_lines(read_drops(spark, landing)).filter(F.col("valid"))
    raters = valid.dropDuplicates(["movie_id", "user_id"]).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    w2 = raters.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(f"{out_dir}/users"))
    run_stream(w2, f"{checkpoint}/users", **run)


def movie_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = latest_snapshot(spark, f"{out_dir}/lines")
    users = latest_snapshot(spark, f"{out_dir}/users")
    return lines.join(users, "movie_id", "full").select(
        "movie_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_users", F.lit(0)).alias("n_users")
    )
