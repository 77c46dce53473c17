"""Token ids on disk as compressed byte planes.

Texts become token ids in the order of their doc_id.  Whole documents are
gathered into chunks, a chunk's ids are cut into blocks of fixed size, and each
block is transposed into byte planes: all lowest bytes, then all second bytes,
and so on.  Bytes of one plane resemble each other, so each plane is compressed
by zstandard on its own.

The files are Parquet with one row per chunk.  Spark commits them as a whole, a
lost task leaves nothing behind, and any Parquet reader opens them.  The columns
beside the planes are the index of the chunks; reading it doesn't touch the ids.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.word_memory import WordMemory, slices
from reelstat.operators.persist import sized, write_table

END_OF_DOCUMENT = 1
#: Ids from which a chunk is complete; it ends with a whole document.
CHUNK_IDS = 1 << 16
BLOCK_IDS = 1 << 16
# Apostrophes can begin a token of letters, and bars occur in special tokens.
_LETTER_AND_MARK = r"""(\pL)([!"#$%&()*+,\-./:;=?@\[\\\]^_`{}~])"""
#: A character that texts hardly hold, and how many words it joins.
_MARK = "\x07"
_WORDS_AT_ONCE = 4096
_CHUNKS = pa.schema(
    [("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]
)
_CHUNKS_DDL = "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of every block of ``ids``, lowest bytes first, compressed one by one."""
    pack = zstandard.ZstdCompressor().compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [pack(plane.tobytes()) for plane in block.T]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.empty(0, dtype="<u4")]
    for at in range(0, len(planes), 4):
        parts = [np.frombuffer(unpack(plane), dtype=np.uint8) for plane in planes[at : at + 4]]
        blocks.append(np.stack(parts, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks)


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, so that every word can be encoded on its own.

    Punctuation after a letter is a word too, as no token reaches from one to the other.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._memory = WordMemory(self._learn)
        self._mark = self._encode(_MARK)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, words: list[str]) -> list[bytes]:
        """Many words are encoded as one text, with a character between them that none of them holds."""
        found: list[bytes] = []
        for at in range(0, len(words), _WORDS_AT_ONCE):
            part = words[at : at + _WORDS_AT_ONCE]
            if len(self._mark) == 1 and not any(_MARK in word for word in part):
                ids = self._encode(f" {_MARK} ".join(part))
                cuts = np.flatnonzero(ids == self._mark[0])
                raw = ids.tobytes()
                found += [raw[4 * a : 4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])]
            else:
                found += [self._encode(word).tobytes() for word in part]
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids per text as little-endian unsigned 32-bit integers."""
        apart = pc.replace_substring_regex(texts.fill_null(""), _LETTER_AND_MARK, r"\1 \2")
        return self._memory.ids(pc.ascii_split_whitespace(apart))


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    return WordEncoder(path)


def _chunk_writer(tokenizer: str):
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), 0, 0
        documents: list[tuple[int | None, bytes]] = []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join([raw for _, raw in documents]), dtype="<u4")
            row = [part, first, len(ids), [i for i, _ in documents], [len(raw) // 4 for _, raw in documents], to_planes(ids)]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _CHUNKS)], schema=_CHUNKS)

        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in slices(batch.column("text")):
                for raw in load(tokenizer).encode(texts):
                    documents.append((next(doc_ids), raw + end))
                    held += len(raw) // 4 + 1
                    if held >= CHUNK_IDS:
                        yield chunk()
                        first, held, documents = first + held, 0, []
        if documents:
            yield chunk()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to the new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read and whose vocabulary drops white space.  Each document ends with an
    end-of-document id; a null or empty text is that id alone.  Documents are
    ordered by doc_id, nulls first; those that share a doc_id follow by a hash
    of their text, and repeated rows are written as often as they occur.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_chunk_writer(tokenizer), _CHUNKS_DDL).write.option("compression", "none").parquet(path)


def chunk_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per written part of ``path``: part and before, the number of ids in all parts before it."""
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, doc_ids, lengths, planes = (batch.column(name)[row].as_py() for name in ("start", "doc_ids", "lengths", "planes"))
            ids = from_planes(planes)
            ends = np.cumsum(lengths)
            own = [ids[end - n : end].tobytes() for end, n in zip(ends, lengths)]
            columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths, pa.int64()), pa.array(own, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start, ids.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit integers with the end-of-document id.
    """
    starts = write_table(chunk_starts(spark, path), f"{path.rstrip('/')}-starts")
    chunks = spark.read.parquet(path).join(sized(starts), "part")
    chunks = chunks.select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "planes")
    return chunks.mapInArrow(_documents, "doc_id long, start long, ids binary")
