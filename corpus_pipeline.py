"""From raw documents to packed training sequences.

Documents of low quality go, then exact copies, then near copies; secrets in
the rest are masked, and the texts are packed.  Each stage takes
(spark, docs, folder), works on all that the stage before kept, and is written
before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import exact_duplicates, jobs, near_duplicates, packing, quality, secrets
from reelstat.operators.persist import new_run_dir, sized, write_table
from reelstat.sources.tables import read_table


def _free(name: str, docs: DataFrame) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def _keyed(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``key``: the doc_id, or where rows share it, a hash of doc_id and text.

    Of rows that repeat both, one stays; rows without doc_id all stay and have no key.
    """
    ids = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    shared = sized(write_table(ids.select("doc_id"), new_run_dir(docs.sparkSession, "shared")))
    single = docs.join(shared, "doc_id", "left_anti").withColumn(key, F.col("doc_id").cast("long"))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", F.sha2("text", 256)), 1)
    several = docs.join(shared, "doc_id", "left_semi").withColumn(key, own).dropDuplicates([key])
    return single.unionByName(several)


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``judge`` doesn't keep; rows without doc_id stay."""
    key = _free("_row_key", docs)
    rows = _keyed(docs, key)
    judged = judge(rows.select(F.col(key).alias("doc_id"), "text"))
    dropped = judged.filter("not kept").select(F.col("doc_id").alias(key)).distinct()
    dropped = write_table(dropped, new_run_dir(docs.sparkSession, "dropped"))
    return rows.join(sized(dropped), key, "left_anti").select(*docs.columns)


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model of the folder's labels accepts; a null text counts as empty."""
    score = _free("quality_score", docs)
    scored = quality.score_documents(docs, jobs.quality_model(spark, folder), score)
    return scored.filter(F.col(score) >= quality.ACCEPT_SCORE).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts; null and empty texts are equal."""
    return _kept(docs, exact_duplicates.exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near duplicates; null and empty texts resemble nothing."""
    return _kept(docs, near_duplicates.near_duplicates)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and n_chars brought in line; null texts stay null."""
    masked = secrets.mask_secrets(docs, secrets.frequent_words(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences as pieces of documents with their ids; a null text is its end-of-document id alone."""
    return packing.pack_documents(docs, jobs.vocabulary(jobs.BYTE_BPE))


STAGES = [
    ("quality", accept_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
