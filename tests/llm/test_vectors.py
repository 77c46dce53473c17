"""Exact top-k search against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import vector_search
from reelstat.llm.jobs import nearest_vectors
from reelstat.llm.vector_search import top_k, whole_numbers
from reelstat.sources.tables import read_table


def brute(rows, every, k=10):
    ids = np.array([i for i, _ in rows])
    values = np.floor(np.array([v for _, v in rows], dtype=np.float64) * 1024)
    want = set()
    for at in np.flatnonzero(ids % every == 0):
        scores = values @ values[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
        want |= {(int(ids[at]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(order)}
    return want


def test_nearest_vectors_of_the_table(spark, sf01):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, sf01, "embeddings").collect()]
    assert set(map(tuple, nearest_vectors(spark, sf01).collect())) == brute(rows, 100)


def test_small_rings_and_many_ties(spark, monkeypatch):
    """A third of the vectors are equal; bounds and rings are small, so most of the search is pruned."""
    for name, value in (("RING_ROWS", 16), ("SAMPLE_ROWS", 40), ("PIVOTS", 6), ("SLICE_RINGS", 5), ("SLICE_BLOCKS", 4), ("QUERY_ROWS", 7)):
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 5))
    rows = [(i, (centres[0] if i % 3 == 0 else centres[i % 9] + rng.normal(size=5) / 20).tolist()) for i in range(900)]
    vectors = whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert set(map(tuple, top_k(vectors, F.col("vec_id") % 10 == 0).collect())) == brute(rows, 10)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (None, [1.0, 1.0]), (6, [1.0]), (1, [0.5, 0.5])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, pivot int")
    assert list(map(tuple, top_k(whole_numbers(frame), F.col("vec_id") % 100 == 0).collect())) == [(0, 1, 1, 1024 * 512)]
    assert top_k(whole_numbers(frame.limit(0)), F.lit(True)).count() == 0
