"""The corpus pipeline keeps clean documents, and each stage's decisions take effect."""

import numpy as np

import corpus_pipeline
from reelstat.llm.secrets import find_secrets
from reelstat.sources.tables import read_table


def test_stages_over_the_documents(spark, sf01, scratch):
    docs = read_table(spark, sf01, "documents")
    columns, before = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf01).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        after = docs.count()
        assert after == before if name == "secrets" else 0.6 * before < after < before
        before = after
    assert not any(find_secrets(r["text"]) for r in docs.collect())
    assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.collect()}
    ends = [np.frombuffer(r["ids"], "<u4")[-1] for r in pieces if r["start"] + len(r["ids"]) // 4 == r["doc_tokens"]]
    assert len(ends) == before and set(ends) == {1}


def test_copies_are_dropped_by_row(spark, sf001):
    """Made-up rows: one delivered twice, and an id with a copy of another document and a text of its own."""
    copied, near = " ".join(f"word{i}" for i in range(200)), " ".join(f"word{i}" for i in range(199))
    own, twice = copied.replace("word", "own"), copied.replace("word", "twice")
    for stage, copy in ((corpus_pipeline.drop_exact_copies, copied), (corpus_pipeline.drop_near_copies, near)):
        docs = spark.createDataFrame([(1, copied), (2, copy), (2, own), (3, twice), (3, twice)], "doc_id long, text string")
        assert sorted(map(tuple, stage(spark, docs, sf001).collect())) == [(1, copied), (2, own), (3, twice)]


def test_columns_with_working_names_keep_their_values(spark, sf001):
    """Made-up columns named like those that the stages add."""
    text = read_table(spark, sf001, "documents").join(read_table(spark, sf001, "labels").filter("quality = 1"), "doc_id").first()["text"]
    docs = spark.createDataFrame([(1, text, 7.5, "k"), (2, None, 1.5, "l")], "doc_id long, text string, quality_score double, _row_key string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert ("7.5", "k") in [(str(r["quality_score"]), r["_row_key"]) for r in stage(spark, docs, sf001).collect()]


def test_stages_on_odd_rows(spark, sf001, odd_documents, no_documents, scratch):
    for kind, docs in (("odd", odd_documents), ("none", no_documents)):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, sf001).write.parquet(f"{scratch}/{kind}{number}")
            docs = spark.read.parquet(f"{scratch}/{kind}{number}")
