"""Packing documents into fixed-length token sequences.

Each partition keeps a fixed number of open windows.  A document's full
windows are emitted at once; its rest goes to the open window that it fills
best, and when it fits none, the fullest window is emitted to make room.  The
windows still open when partitions end are merged at the end by joining their
contents and cutting them at the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm import byte_bpe
from reelstat.operators.persist import new_run_dir

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 256
END_OF_DOCUMENT = 1
#: Open windows that one task merges.
MERGE_WINDOWS = 8192

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("open", pa.bool_()),
    ]
)
_PIECES_DDL = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
_ROWS_OUT = 2000


class _Pieces:
    """Rows on their way out, in batches of bounded size."""

    def __init__(self, first_id: int):
        self.rows: list[tuple] = []
        self.next_id = first_id

    def sequence(self, pieces: list[tuple], open_: bool = False) -> None:
        """Number one sequence and lay its pieces side by side."""
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, ids.tobytes(), doc_tokens, self.next_id, offset, open_))
            offset += len(ids)
        self.next_id += 1

    def batches(self, all_: bool = False) -> Iterator[pa.RecordBatch]:
        if self.rows and (all_ or len(self.rows) >= _ROWS_OUT):
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), _PIECES)]
            self.rows = []
            yield pa.RecordBatch.from_arrays(columns, schema=_PIECES)


def _first_id(kind: int) -> int:
    """Sequence numbers of a task: unique, and the same when the task runs again."""
    return (kind << 62) + (TaskContext.get().partitionId() << 36)


def _packer(tokenizer: str, length: int, open_windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Pieces(_first_id(0))
        windows: list[list[tuple]] = []
        room = np.empty(0, dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(byte_bpe.encode(tokenizer, text.as_py()), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                full = len(ids) - len(ids) % length
                for start in range(0, full, length):
                    out.sequence([(doc_id, start, ids[start : start + length], len(ids))])
                rest = ids[full:]
                if len(rest):
                    fits = np.flatnonzero(room >= len(rest))
                    if len(fits):
                        at = fits[np.argmin(room[fits])]
                    elif len(windows) < open_windows:
                        windows.append([])
                        room = np.append(room, length)
                        at = len(windows) - 1
                    else:
                        at = np.argmin(room)
                        out.sequence(windows[at])
                        windows[at], room[at] = [], length
                    windows[at].append((doc_id, full, rest, len(ids)))
                    room[at] -= len(rest)
                yield from out.batches()
        for pieces in windows:
            out.sequence(pieces, open_=True)
            yield from out.batches()
        yield from out.batches(all_=True)

    return pack


def _merger(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Pieces(_first_id(1))
        pieces: list[tuple] = []
        room = length
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))):
                doc_id, start, raw, doc_tokens = row
                ids = np.frombuffer(raw, dtype="<u4")
                while len(ids):
                    head, ids = ids[:room], ids[room:]
                    pieces.append((doc_id, start, head, doc_tokens))
                    start += len(head)
                    room -= len(head)
                    if not room:
                        out.sequence(pieces)
                        pieces, room = [], length
            yield from out.batches()
        if pieces:
            out.sequence(pieces)
        yield from out.batches(all_=True)

    return merge


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """One row per piece of a document: doc_id, start, ids, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a byte-level
    BPE file that every executor can read.  ids holds the piece's token ids as
    little-endian unsigned 32-bit integers; start counts the document's ids
    before it, and offset the sequence's.  A document is its text's ids and
    one end-of-document id, so a null or empty text is that id alone.  Every
    id lies in exactly one piece.  Repeated rows are packed as often as they
    occur.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = new_run_dir(docs.sparkSession, "packing")
    texts.mapInArrow(_packer(tokenizer, length, open_windows), _PIECES_DDL).write.option("compression", "zstd").parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    left = pieces.filter("open")
    tasks = -(-left.filter("offset = 0").count() // MERGE_WINDOWS)
    merged = left.repartition(max(1, tasks), "sequence_id").sortWithinPartitions("sequence_id", "offset")
    return pieces.filter("not open").unionByName(merged.mapInArrow(_merger(length), _PIECES_DDL)).drop("open")
