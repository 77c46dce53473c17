"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more coordinate that brings them all to the same length, so
the largest inner product is the smallest distance.  Each vector is filed under
its nearest pivot by its distance to it, in blocks that form rings around the
pivot.  A query knows from its own ring and a small sample how good its k-th
result is at least.  Rings stay where they are, in slices of neighbours; queries
travel to the slices they can reach.  There they visit rings from the nearest
outwards and stop where the triangle inequality rules out a better result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.persist import new_run_dir, write_table

PIVOTS = 64
#: Rows that pivots are fitted on and first bounds are taken from.
SAMPLE_ROWS = 4096
RING_ROWS = 1024
QUERY_ROWS = 256
#: Neighbouring rings that lie in one slice, which a search task holds in memory.
SLICE_RINGS = 16
#: Blocks of queries that one search task takes to a slice; more get copies of the slice.
SLICE_BLOCKS = 4096
#: Slack for rounding in distances; a score that is one higher is nearer by far more.
_SLACK = 1e-6


class Pivots(NamedTuple):
    length2: float
    centres: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the coordinate that makes all lengths equal."""
        rest = np.sqrt(np.maximum(self.length2 - (rows * rows).sum(axis=1), 0))
        return np.hstack([rows, rest[:, None]])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * lifted @ self.centres.T
        return np.sqrt(np.maximum(square, 0))


def _fit(rows: DataFrame) -> Pivots:
    """Centres from a bounded sample, picked by a hash of the id."""
    length2 = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    ids = np.array([r["vec_id"] for r in picked], dtype=np.int64)
    sample = np.array([r["vector"] for r in picked], dtype=np.float64)
    pivots = Pivots(length2, np.empty(0), ids, sample)
    lifted = pivots.lifted(sample)
    centres = lifted[:PIVOTS].copy()
    for _ in range(5):
        nearest = pivots._replace(centres=centres).distances(lifted).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = lifted[nearest == k].mean(axis=0)
    return pivots._replace(centres=centres)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _floats(raw: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(raw, dtype=np.float64).reshape(rows, -1)


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row, or minus infinity."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def _visit(block: dict, rings: list[dict], k: int) -> pa.RecordBatch:
    """The best k of each query of a block among the rings of a slice."""
    queries = np.frombuffer(block["ids"], dtype=np.int64)
    values, far = _floats(block["vectors"], len(queries)), _floats(block["pivots"], len(queries))
    least = np.frombuffer(block["least"], dtype=np.float64).copy()
    lengths = (values**2).sum(axis=1) + block["length2"]
    best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    bounds = [np.maximum(np.maximum(far[:, r["pivot"]] - r["high"], r["low"] - far[:, r["pivot"]]), 0) for r in rings]
    for n in np.argsort([bound.min() for bound in bounds], kind="stable"):
        reach = np.sqrt(np.maximum(lengths - 2 * least, 0)) + _SLACK
        open_ = np.flatnonzero(bounds[n] <= reach)
        if not len(open_):
            continue
        ids = rings[n]["ids"]
        for at, scores in zip(open_, values[open_] @ rings[n]["vectors"].T):
            good = np.flatnonzero((scores >= least[at]) & (ids != queries[at]))
            if len(good):
                all_ids, all_scores = np.concatenate([best[at][0], ids[good]]), np.concatenate([best[at][1], scores[good]])
                order = np.lexsort((all_ids, -all_scores))[:k]
                best[at] = all_ids[order], all_scores[order]
                if len(order) == k:
                    least[at] = max(least[at], all_scores[order[-1]])
    columns = [np.repeat(queries, [len(i) for i, _ in best]), *(np.concatenate(c) for c in zip(*best))]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])


def _search(k: int):
    """Takes the rings of a slice and then the blocks of queries that reach it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, rings = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["slice"], row["share"]) != here:
                    here, rings = (row["slice"], row["share"]), []
                if row["query_block"] is not None:
                    yield _visit(row, rings, k)
                    continue
                ids = np.frombuffer(row["ids"], dtype=np.int64)
                rings.append({"pivot": row["pivot"], "low": row["low"], "high": row["high"], "ids": ids, "vectors": _floats(row["vectors"], len(ids))})

    return search


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The k rows with the highest inner product for every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, an array of whole numbers as doubles;
    ``is_query`` is a condition on vec_id.  A query isn't its own result; ties
    go to the smaller vec_id; with fewer than k other rows all are returned.
    Rows with a null id take no part, nor do vectors of another length than
    the most frequent one.  Of rows that repeat a vec_id one counts, the
    smallest vector.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").filter("vec_id is not null and vector is not null")
    rows = write_table(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), f"{run}/rows")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.filter(F.size("vector") == lengths["n"])
    shared = spark.sparkContext.broadcast(_fit(rows))

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = shared.value.distances(shared.value.lifted(_matrix(batch.column("vector"))))
                pivot = far.argmin(axis=1)
                near = far[np.arange(len(far)), pivot]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype(np.int32)), pa.array(near)], names=["vec_id", "vector", "asked", "pivot", "distance"])

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            cuts = np.flatnonzero(np.diff(pivot, prepend=-1))
            cuts = [c for a, b in zip(cuts, [*cuts[1:], len(pivot)]) for c in range(a, b, RING_ROWS)]
            for a, b in zip(cuts, [*cuts[1:], len(pivot)]):
                own = batch.slice(a, b - a)
                near = own.column("distance").to_numpy()
                ids = own.column("vec_id").to_numpy().tobytes()
                asked = own.column("asked").to_numpy(zero_copy_only=False).astype(bool).tobytes()
                values = [[near[0]], [near[-1]], [ids], [_matrix(own.column("vector")).tobytes()], [asked], [number // SLICE_RINGS]]
                yield pa.RecordBatch.from_arrays([pa.array([int(pivot[a])], pa.int32()), *map(pa.array, values)], names=["pivot", "low", "high", "ids", "vectors", "asked", "slice"])
                number += 1

    def query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries of neighbouring rings, with the least score of their k-th result."""
        pivots = shared.value
        waiting: list[tuple] = []

        def block():
            ids, values, least = (np.concatenate(c) for c in zip(*waiting))
            waiting.clear()
            scores = values @ pivots.sample.T
            scores[ids[:, None] == pivots.sample_ids] = -np.inf
            lifted = np.hstack([values, np.zeros((len(values), 1))])
            columns = [[x.tobytes()] for x in (ids, values, pivots.distances(lifted), np.maximum(least, _kth(scores, k)))]
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([pivots.length2])], names=["ids", "vectors", "pivots", "least", "length2"])

        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], dtype=np.int64), np.flatnonzero(np.frombuffer(row["asked"], dtype=bool))
                values = _floats(row["vectors"], len(ids))
                for at in range(0, len(asked), QUERY_ROWS):
                    own = asked[at : at + QUERY_ROWS]
                    scores = values[own] @ values.T
                    scores[np.arange(len(own)), own] = -np.inf
                    waiting.append((ids[own], values[own], _kth(scores, k)))
                    if sum(len(w[0]) for w in waiting) >= QUERY_ROWS:
                        yield block()
        if waiting:
            yield block()

    filed = rows.withColumn("asked", F.coalesce(is_query, F.lit(False)))
    filed = write_table(filed.mapInArrow(file_rows, "vec_id long, vector array<double>, asked boolean, pivot int, distance double"), f"{run}/filed")
    ordered = filed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    ring = ordered.mapInArrow(rings, "pivot int, low double, high double, ids binary, vectors binary, asked binary, slice long")
    # Slices are numbered within a task; written, they keep their numbers if a task runs again.
    ring = write_table(ring.withColumn("slice", F.struct(F.spark_partition_id().alias("task"), "slice")), f"{run}/rings")
    asked = ring.select("ids", "vectors", "asked").mapInArrow(query_blocks, "ids binary, vectors binary, pivots binary, least binary, length2 double")
    asked = write_table(asked.withColumn("query_block", F.monotonically_increasing_id()), f"{run}/queries")

    shares = max(1, -(-asked.count() // SLICE_BLOCKS))
    share = F.pmod(F.xxhash64("query_block"), F.lit(shares)).cast("int")
    reach = asked.select("query_block", "ids", "vectors", "pivots", "least", "length2").mapInArrow(
        _reaches, "query_block long, pivot int, inner double, outer double"
    )
    spans = ring.groupBy("slice", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    visits = reach.join(spans, "pivot").filter("high >= inner and low <= outer").select("query_block", "slice").distinct()
    blocks = asked.join(visits, "query_block").withColumn("share", share)
    held = ring.drop("asked").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    tasks = held.unionByName(blocks, allowMissingColumns=True).repartition("slice", "share")
    tasks = tasks.sortWithinPartitions("slice", "share", F.col("query_block").asc_nulls_first())
    found = tasks.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of queries and pivot: the distances between which the rings lie that its queries reach."""
    for batch in batches:
        for row in batch.to_pylist():
            far = _floats(row["pivots"], len(row["ids"]) // 8)
            values = _floats(row["vectors"], len(far))
            least = np.frombuffer(row["least"], dtype=np.float64)
            reach = np.sqrt(np.maximum((values**2).sum(axis=1) + row["length2"] - 2 * least, 0))[:, None] + _SLACK
            n = far.shape[1]
            columns = [(far - reach).min(axis=0), (far + reach).max(axis=0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["query_block"]] * n, pa.int64()), pa.array(range(n), pa.int32()), *map(pa.array, columns)],
                names=["query_block", "pivot", "inner", "outer"],
            )


def whole_numbers(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector with every component x as floor(scale * x).

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(F.col("embedding").isNotNull() & finite)
    return valid.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
