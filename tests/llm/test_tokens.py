"""Token ids, packing, rollups and SentencePiece against the reference libraries."""

import itertools
import tempfile
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm import byte_bpe as bpe
from reelstat.llm import sentencepiece_backend as pieces
from reelstat.llm.packing import pack_documents
from reelstat.llm.token_rollup import TokenRollup, count_tokens, deleted, inserted, revised
from reelstat.sources.tables import read_table

TEXTS = ["", " ", "a  b", "x\n\n  y\t z ", "it's they'll I'D 12three", "日本 🙂 é _a__", "<|endoftext|> </s>", "one  <|endoftext|>\n two<|endoftext|><|endoftext|>  ", "a" * 5000, "  \n \n", "\x00\x07"]


@pytest.fixture(scope="module")
def reference(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_vocabulary_file(spark, sf001, byte_bpe, reference):
    for text in TEXTS + [r["text"] for r in read_table(spark, sf001, "documents").limit(60).collect()]:
        assert bpe.encode(byte_bpe, text).tolist() == reference(text)


@pytest.mark.parametrize("open_windows", [2, 256])
def test_packing_keeps_every_id_once(spark, sf001, byte_bpe, reference, open_windows):
    docs = read_table(spark, sf001, "documents").repartition(3)
    rows = pack_documents(docs, byte_bpe, length=512, open_windows=open_windows).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert ids
        by_doc.setdefault(r["doc_id"], []).append((r["start"], ids))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    for doc_id, text in texts.items():
        whole = []
        for start, ids in sorted(by_doc[doc_id]):
            assert start == len(whole)
            whole += ids
        assert whole == [*reference(text), 1]
    filled = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
        filled.append(at)
    assert 1 - sum(filled) / (512 * len(filled)) < 0.05


def test_packing_odd_rows(odd_documents, no_documents, byte_bpe):
    rows = pack_documents(odd_documents, byte_bpe).collect()
    assert Counter(r["doc_id"] for r in rows)[6] == 2
    assert {r["doc_tokens"] for r in rows if r["doc_id"] in (3, 4)} == {1}
    assert pack_documents(no_documents, byte_bpe).count() == 0


def test_rollup_adds_up_changes_once(spark, byte_bpe):
    schema = "source string, lang string, tokenizer string, n_tokens long, better long"
    docs = spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, 5), (None, "en", "v1", 7, 7), ("b", None, "v1", 1, 1)], schema)
    rollup = TokenRollup(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rollup")
    totals = lambda: {(r["source"], r["lang"]): (r["n_docs"], r["n_tokens"]) for r in rollup.totals().collect()}
    assert totals() == {}
    assert rollup.commit("day-1", inserted(docs)) and not rollup.commit("day-1", inserted(docs))
    assert totals() == {("a", "en"): (2, 15), (None, "en"): (1, 7), ("b", None): (1, 1)}
    rollup.commit("day-2", revised(docs, "n_tokens", "better").unionByName(deleted(docs.filter("source = 'b'"))))
    assert totals() == {("a", "en"): (2, 17), (None, "en"): (1, 7)}
    with pytest.raises(ValueError):
        rollup.commit("../day", inserted(docs))


def test_token_counts(odd_documents, no_documents, byte_bpe, reference):
    rows = count_tokens(odd_documents.withColumn("lang", F.lit("xx")), byte_bpe).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    assert all(r["n_tokens"] == len(reference(texts[r["doc_id"]])) and r["n_chars"] == len(texts[r["doc_id"]] or "") for r in rows)
    assert len(rows) == 11 and count_tokens(no_documents, byte_bpe).count() == 0


def test_sentencepiece_ids_and_texts(spark, sf001, piece_model):
    codec = pieces.load(piece_model)
    texts = TEXTS + [r["text"] for r in read_table(spark, sf001, "documents").collect()]
    ids, same, back = codec.encode(texts)
    assert ids == reference_ids(piece_model, texts) and all(same) and all(back)
    assert codec.decode(ids) == texts


def reference_ids(path, texts):
    whole = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    return [np.array(ids, dtype="<u4").tobytes() for ids in whole]


def test_parity_equals_a_comparison_of_whole_texts(tmp_path):
    """A made-up model whose scores and merges disagree, and which knows few characters, so that some texts fail each check."""
    scored = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -9.0, 1), ("a", -7.0, 1), ("b", -8.0, 1), ("▁▁", -1.0, 1), ("ab", -3.0, 1), ("▁a", -2.0, 1), ("ba", -3.0, 1)]
    path = tmp_path / "bpe.model"
    path.write_bytes(_message(*((1, _message((1, t.encode()), (2, s), (3, k))) for t, s, k in scored), (2, _message((3, 2))), (3, _message((1, b"identity"), (3, 1), (4, 0)))))
    codec = pieces.Codec(str(path))
    texts = ["".join(p) for n in range(5) for p in itertools.product("ab z▁", repeat=n)]
    ids, same, back = codec.encode(texts)
    assert same == [a == b for a, b in zip(ids, reference_ids(path, texts))]
    assert back == [a == b for a, b in zip(codec.decode(ids), texts)] and any(back) and not all(back)


def _message(*fields):
    """A protocol-buffer message of (number, value); the test builds its own small model with it."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number << 3 | 5]) + np.float32(value).tobytes()
        elif isinstance(value, int):
            out += bytes([number << 3]) + bytes([value])
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_models_are_rebuilt(tmp_path):
    scored = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -3.0, 1), ("a", -4.0, 1), ("b", -4.1, 1), ("ab", -4.5, 1), ("▁ab", -5.0, 1), ("ba", -6.5, 1)]
    parts = [(1, _message((1, t.encode()), (2, s), (3, k))) for t, s, k in scored]
    raw = _message(*parts, (2, _message((3, 1))), (3, _message((1, b"identity"), (3, 1), (4, 1))))
    path = tmp_path / "unigram.model"
    path.write_bytes(raw)
    codec, reference = pieces.Codec(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["ab", "abba  bab", " a b ", "", "baab ab"]
    assert codec.model.kind == 1
    assert [np.frombuffer(i, "<u4").tolist() for i in codec.encode(texts)[0]] == reference.encode(texts)


def test_sentencepiece_documents(odd_documents, no_documents, piece_model):
    encoded = pieces.encode_documents(odd_documents, piece_model)
    rows = encoded.collect()
    assert len(rows) == 11 and all(r["same_ids"] and r["round_trip"] for r in rows)
    texts = sorted((r["doc_id"] or 0, r["text"]) for r in pieces.decode_documents(encoded, piece_model).collect())
    assert texts == sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_documents.collect())
    assert pieces.encode_documents(no_documents, piece_model).count() == 0
