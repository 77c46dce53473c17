"""Short codes for vectors: every part is named by the nearest entry of a codebook.

The nearest entry is found by slicing.  Per dimension the entries' coordinates
are sorted, and each place in that order carries a bit mask of the entries
before it.  A first guess gives a radius that the nearest entry can't lie
outside of.  In each dimension two places then enclose the entries within the
radius, their masks differ by exactly those entries, and the intersection over
all dimensions leaves few candidates to measure.

Everything is in whole numbers, so codes don't depend on how rows are spread
over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8
#: Entries per part; a mask has room for 64.
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Components from which squared distances could leave 64-bit integers.
TOO_LARGE = 8192


class Codebook:
    """The entries of one part, ready for search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, axis=0)
        masks = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self._before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), masks])
        self._widest = int(np.argmax(np.ptp(entries, axis=0)))
        self._by_widest = order[:, self._widest]

    def _distances(self, rows: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((rows - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, rows: np.ndarray) -> np.ndarray:
        """Per row a mask of entries that holds all nearest ones."""
        place = np.searchsorted(self._sorted[:, self._widest], rows[:, self._widest])
        guess = self._by_widest[np.minimum(place, len(self.entries) - 1)]
        radius = np.sqrt(self._distances(rows, guess)).astype(np.int64) + 1
        masks = np.full(len(rows), ~np.uint64(0))
        for d in range(rows.shape[1]):
            low = np.searchsorted(self._sorted[:, d], rows[:, d] - radius, side="left")
            high = np.searchsorted(self._sorted[:, d], rows[:, d] + radius, side="right")
            masks &= self._before[high, d] ^ self._before[low, d]
        return masks

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the nearest entry, the first of equally near ones, and its squared distance."""
        masks = self.candidates(rows)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        found = np.zeros(len(rows), dtype=np.int64)
        for entry in range(len(self.entries)):
            at = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            far = self._distances(rows[at], entry)
            nearer = far < best[at]
            best[at[nearer]] = far[nearer]
            found[at[nearer]] = entry
        return found, best


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector with every component x as floor(scale * x).

    Rows whose vector is null or holds null or non-finite components are left
    out.  Components of ``TOO_LARGE`` or more stop the job with an error.
    """
    whole = lambda x: F.when(F.abs(x) < TOO_LARGE, F.floor(x * scale)).otherwise(F.raise_error(F.lit("a vector component is too large")).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.filter(F.col("embedding").isNotNull() & finite).select("vec_id", "label", F.transform("embedding", whole).alias("vector"))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (part, row, place); the last part is filled up with zeros."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts)))
    return rows.reshape(len(rows), parts, -1).swapaxes(0, 1)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as (part, entry, place), fitted on all ``vectors``.

    ``vectors`` has vec_id and vector, whole numbers in arrays of one length;
    write it first, because it is read once per round.  The first entries are
    the vectors with the smallest vec_ids, in that order; of fewer vectors
    each is an entry.  Every round replaces an entry by the mean, rounded
    down, of the parts that are nearest to it.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.empty((parts, 0, 0), dtype=np.int64)
    books = _parts(first, parts).copy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per part, entry and place with the task's sum and count."""
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        search = [Codebook(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                for part, rows in enumerate(_parts(batch.column("vector"), parts)):
                    codes = search[part].nearest(rows)[0]
                    used, starts = np.unique(np.sort(codes), return_index=True)
                    total[part, used] += np.add.reduceat(rows[np.argsort(codes, kind="stable")], starts, axis=0)
                    count[part] += np.bincount(codes, minlength=count.shape[1])
        part, entry, place = (i.astype(np.int32).ravel() for i in np.indices(books.shape))
        columns = [part, entry, place, total.ravel(), np.broadcast_to(count[:, :, None], books.shape).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "place", "total", "n"])

    for _ in range(rounds):
        added = vectors.select("vector").mapInArrow(sums, "part int, entry int, place int, total long, n long")
        means = added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect()
        books = books.copy()
        for r in means:
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, codes and error of ``vectors``.

    codes has one byte per part, the number of its nearest entry; error is the
    squared distance to those entries, summed over parts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(book) for book in books if len(book)]
        for batch in batches:
            if batch.num_rows:
                found = [book.nearest(rows) for book, rows in zip(search, _parts(batch.column("vector"), len(books)))]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                error = np.sum([far for _, far in found], axis=0)
                columns = [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "codes", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id long, label {kind}, codes binary, error long")


def same_length(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those of another length than the most frequent, on a tie the smaller."""
    most = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.filter(F.size("vector") == (most["n"] if most else 0))
