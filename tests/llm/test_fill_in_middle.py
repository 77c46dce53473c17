"""Fill-in-the-middle: cuts from the wavelet matrix against a plain split of the text."""

import hashlib
import re

import numpy as np

from reelstat.llm import fill_in_middle as fim
from reelstat.llm import jobs
from reelstat.sources.tables import read_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", " ", "a", " a", "a ", " \t\n ", "one two  three\nfour ", "日本 🙂 é́ x y", "<P> marked", "a<S", "<", "x " * 3000, "b" * 3000]


def plain_version(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by splitting the text into a list."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_ranks_count_symbols():
    rng = np.random.default_rng(5)
    for n in (0, 1, 63, 64, 65, 500):
        symbols = rng.integers(0, 8, n).astype(np.uint8)
        matrix = fim.WaveletMatrix(symbols, levels=3)
        assert all(matrix.rank(s, at) == (symbols[:at] == s).sum() for s in range(8) for at in range(n + 1))


def test_every_cut_and_every_form():
    forms = set()
    for text in TEXTS:
        units, words = UNIT.findall(text), fim.Words(text)
        assert words.count == len(units)
        assert [words.end_of(k) for k in range(len(units) + 1)][:50] == [len("".join(units[:k])) for k in range(len(units) + 1)][:50]
        for doc_id in range(60):
            made = fim.rearrange(doc_id, text)
            forms.add(made.form)
            assert (made.n, made.form, made.prefix_chars, made.middle_chars, made.output) == plain_version(doc_id, text)
            assert fim.restore(made.output, made.form) == text
    assert forms == {"plain", "psm", "spm"}


def test_documents_of_the_table(spark, sf01):
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, sf01, "documents").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = jobs.middles_moved(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_version(r["doc_id"], texts[r["doc_id"]])
        assert tuple(r)[1:] == (*want[:4], digest(want[4]), digest(texts[r["doc_id"]]))


def test_odd_rows(odd_documents, no_documents):
    rows = fim.rearrange_documents(odd_documents).collect()
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_documents.collect())
    assert sorted((r["doc_id"] or 0, r["restored"]) for r in rows) == texts
    assert all(r["form"] == "plain" and r["n"] == 0 for r in rows if r["doc_id"] in (3, 4))
    assert fim.rearrange_documents(no_documents).count() == 0
