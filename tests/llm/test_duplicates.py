"""Exact and near duplicates against brute force."""

import hashlib
import re

import numpy as np
import pytest

from reelstat.llm import near_duplicates as near
from reelstat.llm.components import connected_components
from reelstat.llm.exact_duplicates import build_index, exact_duplicates
from reelstat.llm.shingles import shingle_sets
from reelstat.sources.tables import read_table


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def brute_components(rows):
    """{doc_id: smallest reachable doc_id} by comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    having = {}
    for i, s in sets.items():
        for x in s:
            having.setdefault(x, []).append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in having[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}, {i: len(s) for i, s in sets.items()}


def varied(rng, base, changes):
    out = list(base)
    for at in rng.integers(0, len(base), changes):
        out[at] = f"w{rng.integers(1_000_000)}"
    return " ".join(out)


def test_shingle_sets_match_sets_of_words():
    texts = ["A b C d e f", "a b c d e f", "x", "", None, "é É a b c", "a b c d e a b c d e", "  nbsp joins"]
    got = list(shingle_sets(texts))
    assert [len(g) for g in got] == [len(shingles(t)) for t in texts]
    assert np.array_equal(got[0], got[1]) and not np.array_equal(got[0], got[5])


def test_components_of_chains_and_loops(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (70, 60), (60, 70)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {60: 60, 70: 60}


@pytest.mark.parametrize("group_shingles", [near.GROUP_SHINGLES, 4000])
def test_near_duplicates_match_brute_force(spark, group_shingles):
    """A hot group of varied copies, smaller ones, and single texts; also with groups split over tasks."""
    rng = np.random.default_rng(5)
    rows = []
    for copies, length, changes in ((150, 100, 4), (12, 60, 2), (5, 300, 9), (3, 7, 0)):
        base = [f"b{rng.integers(1_000_000)}" for _ in range(length)]
        rows += [(len(rows) + i, varied(rng, base, int(rng.integers(0, changes + 1)))) for i in range(copies)]
    rows += [(1000 + i, " ".join(f"s{rng.integers(1_000_000)}" for _ in range(40))) for i in range(30)]
    want, sizes = brute_components(rows)
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), group_shingles).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_the_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    want, _ = brute_components([(r["doc_id"], r["text"]) for r in docs.collect()])
    got = near.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    got = near.near_duplicates(odd_documents).collect()
    assert len(got) == 11
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[2]["component_id"] == 1 and by_id[6]["component_id"] == 5 and by_id[7]["n_shingles"] == 1
    assert by_id[None]["component_id"] is None and by_id[None]["kept"]
    assert all(by_id[i]["n_shingles"] == 0 and by_id[i]["kept"] for i in (3, 4, 9))
    assert near.near_duplicates(no_documents).count() == 0


def brute_exact(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    out = {}
    for body, members in groups.items():
        for _, i in members:
            out[i] = (min(members)[1], len(members), hashlib.sha256(body.encode()).hexdigest())
    return out


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 2000])
def test_exact_duplicates_match_brute_force(spark, sf001, bucket_bytes):
    """With small buckets the directory doubles, and a text with many copies is chained."""
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, sf001, "documents").collect()]
    rows += [(10_000 + i, "copied again and again" + " " * (i % 3)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_duplicates(docs, bucket_bytes).collect()}
    assert got == brute_exact(rows)
    _, index = build_index(docs, bucket_bytes)
    buckets = index.select("bucket").distinct().count()
    assert buckets == 1 if bucket_bytes > 1e6 else buckets > 50


def test_exact_duplicates_of_odd_rows(odd_documents, no_documents):
    got = exact_duplicates(odd_documents).collect()
    assert len(got) == 11
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[6]["keep_id"] == 5 and by_id[6]["group_size"] == 3
    assert by_id[3]["keep_id"] == 9 and by_id[4]["group_size"] == 3 and by_id[None]["kept"]
    assert exact_duplicates(no_documents).count() == 0
