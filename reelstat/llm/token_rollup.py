"""Token totals kept up to date by signed changes.

A rollup is a folder of small Parquet tables, one per committed batch, with
the signed change of documents and tokens per source, language and tokenizer
version.  Totals are sums over the committed batches, so inserts, deletes and
revised counts all add up, and no earlier batch is read to commit a new one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import byte_bpe

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, n_chars (code points) and n_tokens of every document; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            sizes = [(len(t), len(encoder.encode_ordinary(t))) for t in ((x.as_py() or "") for x in texts)]
            chars, tokens = (pa.array([s[i] for s in sizes], pa.int64()) for i in (0, 1))
            kept = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*kept, chars, tokens], names=["doc_id", "source", "lang", "n_chars", "n_tokens"])

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")),
    )
    return texts.mapInArrow(count, "doc_id long, source string, lang string, n_chars long, n_tokens long")


def inserted(counts: DataFrame, tokens: str | Column = "n_tokens") -> DataFrame:
    """Changes that add documents with their token counts."""
    return counts.select(*KEYS, F.lit(1).alias("docs"), (F.col(tokens) if isinstance(tokens, str) else tokens).alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again, with the counts they were added with."""
    return counts.select(*KEYS, F.lit(-1).alias("docs"), (-F.col("n_tokens")).alias("tokens"))


def revised(counts: DataFrame, old: str | Column, new: str | Column) -> DataFrame:
    """Changes that replace the old counts of known documents."""
    old, new = (F.col(c) if isinstance(c, str) else c for c in (old, new))
    return counts.select(*KEYS, F.lit(0).alias("docs"), (new - old).alias("tokens"))


class TokenRollup:
    """Additive token totals at ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """Batch id -> the folder that counts for it: the first complete attempt by name."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        folders = sorted(str(status.getPath().getParent()) for status in found or ())
        return {folder.split("/")[-2]: folder for folder in reversed(folders)}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch once; False if a batch of this id was committed before.

        An attempt counts when Spark has marked its folder complete, so a
        failed one leaves nothing behind in the totals and can be repeated.
        """
        if not re.fullmatch(r"[A-Za-z0-9-]+", batch_id):
            raise ValueError(f"a batch id has letters, digits and hyphens only: {batch_id!r}")
        if batch_id in self._committed():
            return False
        totals = changes.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        totals.write.parquet(f"{self.path}/{batch_id}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_docs, n_tokens; groups emptied by deletes are left out.

        A null source or language is a group of its own.
        """
        folders = list(self._committed().values())
        schema = "source string, lang string, tokenizer string, docs long, tokens long"
        batches = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        sums = batches.groupBy(*KEYS).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        return sums.filter("n_docs != 0 or n_tokens != 0")
