"""Token files: byte planes and documents come back unchanged, in order."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstat.llm import jobs, token_files
from reelstat.llm.word_memory import WordMemory
from reelstat.sources.tables import read_table


@pytest.fixture(scope="module")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_planes_round_trip(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    rng = np.random.default_rng(1)
    for n in (0, 1, 99, 100, 101, 1000):
        ids = rng.integers(0, 2**32, n).astype("<u4")
        planes = token_files.to_planes(ids)
        assert len(planes) == 4 * -(-n // 100) and np.array_equal(token_files.from_planes(planes), ids)


def test_words_give_the_ids_of_whole_texts(spark, sf001, word_bpe):
    texts = [r["text"] or "" for r in read_table(spark, sf001, "documents").collect()]
    texts += ["", " \t\n", "It's THEY'LL 'd 12three ½", "é ́x Å İI ΑΣ ΑΣ.", "a b c\x1cd\x85e", "<|endoftext|> x<|startoftext|>y", "日本 🙂 _a__", "a=\u0338b well-known e.g. x_y[z]\\w don't-'s a&&&b$", "<|ENDOFTEXT|>", "a" * 5000]
    tokenizer = Tokenizer.from_file(word_bpe)
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = token_files.WordEncoder(word_bpe)
    assert encoder.encode(pa.array(texts)) == want and encoder.encode(pa.array(["skipped", *texts, None])[1:]) == [*want, b""]


def test_full_memory_keeps_the_words_in_use():
    learned = []
    memory = WordMemory(lambda words: [learned.append(w) or w.encode("utf-32-le") for w in words], limit=8)
    for texts in ([["ab", "cd"], ["ab"]], [["ab", "ef"], []], [["ab", "gh", "ij"]], [["ab", "gh"]], [["cd"]], [[]], []):
        assert memory.ids(pa.array(texts, pa.list_(pa.string()))) == ["".join(words).encode("utf-32-le") for words in texts]
    assert learned.count("ab") == 1 and learned.count("cd") == 2


def checked(spark, docs, want, word_bpe, path):
    token_files.write_token_files(docs, word_bpe, path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    at = 0
    for r in rows:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    encode = Tokenizer.from_file(word_bpe).encode
    assert [r["doc_id"] for r in rows] == [i for i, _ in want]
    got = sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    assert got == sorted((i or 0, [*encode(text or "", add_special_tokens=False).ids, 1]) for i, text in want)


def test_files_hold_every_document_in_order(spark, sf001, word_bpe, scratch):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").repartition(5)
    checked(spark, docs, sorted(map(tuple, docs.collect())), word_bpe, f"{scratch}/files")


def test_files_of_odd_rows(spark, odd_documents, no_documents, word_bpe, scratch):
    want = sorted(((r["doc_id"], r["text"]) for r in odd_documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    checked(spark, odd_documents, want, word_bpe, f"{scratch}/odd")
    token_files.write_token_files(no_documents, word_bpe, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_job_adds_up(spark, sf001):
    rows = sorted(map(tuple, jobs.token_ids_on_disk(spark, sf001).collect()))
    assert [start for _, start, _, _ in rows] == np.cumsum([0, *(n for _, _, n, _ in rows[:-1])]).tolist()
    text = read_table(spark, sf001, "documents").filter(f"doc_id = {rows[0][0]}").first()["text"]
    ids = Tokenizer.from_file(jobs.vocabulary(jobs.WORD_BPE)).encode(text, add_special_tokens=False).ids + [1]
    assert rows[0][2:] == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
