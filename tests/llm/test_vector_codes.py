"""Vector codes against a loop over all entries."""

import hashlib

import numpy as np
import pytest

from reelstat.llm import jobs, vector_codes
from reelstat.sources.tables import read_table


def brute(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error, label_error, digest) with every distance measured; rows are (vec_id, vector, label)."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    values = np.floor(4096 * np.array([r[1] for r in rows], dtype=np.float64)).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(values, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            far = ((part[:, None, :] - book) ** 2).sum(axis=2)
            own = far.argmin(axis=1)
            if turn < rounds:
                for k in set(own.tolist()):
                    book[k] = part[own == k].sum(axis=0) // (own == k).sum()
        codes.append(own)
        errors = errors + far.min(axis=1)
        books += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    by_label = {label: sum(int(e) for e, x in zip(errors, labels) if x == label) for label in set(labels)}
    return {(i, "".join(f"{c[n]:02x}" for c in codes), int(errors[n]), by_label[labels[n]], digest) for n, i in enumerate(ids)}


def test_codes_of_the_table(spark, sf01):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in read_table(spark, sf01, "embeddings").collect()]
    assert set(map(tuple, jobs.coded_vectors(spark, sf01).collect())) == brute(rows)


def test_candidates_are_few_and_hold_the_nearest():
    rng = np.random.default_rng(2)
    centres = rng.integers(-4000, 4000, (16, 6))
    centres[9] = centres[4]
    rows = np.vstack([centres[rng.integers(0, 16, 3000)] + rng.integers(-200, 200, (3000, 6)), centres])
    book = vector_codes.Codebook(centres)
    far = ((rows[:, None, :] - centres) ** 2).sum(axis=2)
    codes, best = book.nearest(rows)
    assert np.array_equal(codes, far.argmin(axis=1)) and np.array_equal(best, far.min(axis=1)) and 9 not in codes
    assert np.bitwise_count(book.candidates(rows)).mean() < 8


@pytest.mark.parametrize("length", [8, 10])
def test_odd_vectors(spark, scratch, length):
    """Made-up rows with ties, nulls, a wrong length, repeated rows and clashing column names."""
    good = [[((i * j) % 7 - 3) / 2 for j in range(length)] for i in range(40)]
    rows = [(i, v, None if i % 3 else i % 2, "x", 1) for i, v in enumerate(good)] + [(5, good[5], None, "x", 1)]
    bad = [(90, None, 1, "x", 1), (91, [None] * length, 1, "x", 1), (92, [float("nan")] * length, 1, "x", 1), (93, [float("-inf")] * length, 1, "x", 1), (94, [1.0], 1, "x", 1)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int, code string, error int")
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    padded = [(i, v + [0.0] * (-length % 8), label) for i, v, label, _, _ in rows]
    assert sorted(map(tuple, jobs.coded_vectors(spark, scratch).collect())) == sorted([*brute(padded), *(r for r in brute(padded) if r[0] == 5)])


def test_few_and_no_vectors(spark, scratch):
    frame = spark.createDataFrame([(i, [float(i)] * 8, 0) for i in range(3)], "vec_id long, embedding array<float>, label int")
    for name, own in (("few", frame), ("none", frame.limit(0))):
        own.write.parquet(f"{scratch}/{name}/embeddings.parquet")
        got = sorted(map(tuple, jobs.coded_vectors(spark, f"{scratch}/{name}").collect()))
        assert [r[1:4] for r in got] == ([(f"0{i}" * 8, 0, 0) for i in range(3)] if name == "few" else [])
    with pytest.raises(Exception, match="too large"):
        vector_codes.whole_vectors(spark.createDataFrame([(1, [1e9], 0)], frame.schema)).collect()
