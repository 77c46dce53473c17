"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical without white space.  Each text gets
a 64-bit key.  Buckets are ranges of keys that share their first bits; a
directory keeps doubling, one more bit at a time, where a bucket is overfull.
A key that alone overfills a bucket, as thousands of copies of one text do,
is chained over several overflow parts instead.  Owner tasks take the buckets,
group texts by their bytes, so colliding keys stay apart, and write the index.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.persist import new_run_dir, sized, write_table

#: Bytes of text that a bucket should hold at most.
BUCKET_BYTES = 8 << 20
#: Bits that buckets may be deeper than an even spread needs.
SPARE_BITS = 3
_SHIFT = Decimal(2**64)
_LAST = Decimal(2**63)
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), _WHITE_SPACE, "")


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def _best(n_chars: Column, doc_id: Column) -> Column:
    """Most code points first, then the smallest doc_id, as one ordered number.

    A decimal keeps the maximum inside a hash aggregate.
    """
    rest = F.coalesce(F.lit(_LAST) - doc_id.cast("decimal(20,0)"), F.lit(Decimal(0)))
    return (n_chars.cast("decimal(11,0)") * F.lit(_SHIFT) + rest).cast("decimal(38,0)")


def _best_id(best: Column) -> Column:
    rest = best % F.lit(_SHIFT)
    return F.when(rest > 0, (F.lit(_LAST) - rest).cast("long"))


def _directory(entries: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """(prefix, bucket) for every prefix of the deepest level, and that level's bits.

    A bucket is named by its depth and first bits.  Every prefix belongs to
    the shallowest bucket that isn't overfull.
    """
    total = entries.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, (total // bucket_bytes).bit_length() + SPARE_BITS)
    loads = entries.groupBy(_prefix(F.col("key"), depth).alias("prefix")).agg(F.sum("n_bytes").alias("load"))
    levels = loads.select("prefix", "load", F.explode(F.sequence(F.lit(max(0, depth - 2 * SPARE_BITS)), F.lit(depth))).alias("bits"))
    levels = levels.withColumn("head", F.expr(f"shiftrightunsigned(prefix, {depth} - bits)"))
    fitting = levels.groupBy("bits", "head").agg(F.sum("load").alias("load")).filter((F.col("load") <= bucket_bytes) | (F.col("bits") == depth))
    chosen = levels.drop("load").join(fitting, ["bits", "head"]).groupBy("prefix").agg(F.min("bits").cast("long").alias("bits"))
    name = F.expr(f"shiftleft(bits, 56) + shiftrightunsigned(prefix, {depth} - cast(bits as int))")
    return chosen.select("prefix", name.alias("bucket")), depth


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, DataFrame]:
    """Written entries (a row per document) and index (a row per different text).

    Entries: doc_id, n_chars, n_bytes, key, text_sha256.  Index: bucket, key,
    text_sha256, keep_id, group_size.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), normalised(F.col("text")).alias("body"))
    rows = rows.withColumn("key", F.xxhash64("body"))
    entries = write_table(
        rows.select("doc_id", "n_chars", F.octet_length("body").cast("long").alias("n_bytes"), "key", F.sha2("body", 256).alias("text_sha256")),
        f"{run}/entries",
    )
    directory, depth = _directory(entries, bucket_bytes)
    directory = write_table(directory, f"{run}/directory")
    chains = entries.groupBy("key").agg(F.sum("n_bytes").alias("load")).filter(F.col("load") > bucket_bytes)
    chains = write_table(chains.select("key", F.ceil(F.col("load") / bucket_bytes).cast("int").alias("chain")), f"{run}/chains")

    owned = rows.withColumn("prefix", _prefix(F.col("key"), depth)).join(sized(directory), "prefix")
    owned = owned.join(sized(chains), "key", "left").withColumn(
        "link", F.when(F.col("chain").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id", "n_chars"), F.col("chain")))
    )
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    groups = (
        owned.repartition(tasks, "bucket", "link")
        .groupBy("bucket", "link", "key", "body")
        .agg(F.count("*").alias("n"), F.max(_best(F.col("n_chars"), F.col("doc_id"))).alias("best"))
    )
    parts = groups.select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "n", "best")
    whole = parts.groupBy("bucket", "key", "text_sha256").agg(F.sum("n").alias("group_size"), F.max("best").alias("best"))
    index = whole.select("bucket", "key", "text_sha256", _best_id(F.col("best")).alias("keep_id"), "group_size")
    return entries, write_table(index, f"{run}/index")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` has doc_id and text; further columns are ignored.  Of equal texts
    the one with the most code points stays, then the smallest doc_id.  Null
    and empty texts are equal to each other.  If a row that stays is repeated
    with the same doc_id, all its repeats are marked as kept.
    """
    entries, index = build_index(docs, bucket_bytes)
    found = entries.join(index.drop("bucket"), ["key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
