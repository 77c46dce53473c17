"""Secrets in texts: fixed token shapes, and passwords judged by guessing cost.

Assignments of long values, access keys and long hexadecimal runs are found by
their shape.  Values in a credential context that have no such shape, or reach
beyond it, are judged by how many guesses an attacker would need: dynamic
programming cuts a value into words, dates, repeats, keyboard walks and
brute-force spans at the least total cost, and values that stay expensive are
reported as passwords.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators.persist import new_run_dir, write_table

KINDS = ("assign", "access", "hex", "password")
#: Powers of ten of guesses from which a value counts as a password; eight random characters cost 8.
LEAST_COST = 7.5

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|credentials?|(?:api|access|auth|private)[_\x20-]?key|token)["']?"""
    r"""\s{0,4}(?:[:=]>?|\bis\b)\s{0,4}["']?([^\s"'<>]{8,})|://[^\s/:@]+:([^\s/@]{8,})@""",
    re.I | re.A,
)
_CONTEXT_WORDS = ("passw", "passphrase", "passcode", "pwd", "secret", "credential", "key", "token", "://")

# Frequent parts of chosen passwords, most frequent first.
CHOSEN_WORDS = (
    "password pass admin user login welcome secret test guest root master hello love monkey dragon letmein "
    "changeme change default example sample your my here the and token key api access private public "
    "sunshine princess football baseball soccer hockey shadow superman batman summer winter spring autumn "
    "january february march april may june july august september october november december "
    "monday tuesday wednesday thursday friday saturday sunday house flower freedom money computer internet "
    "server system database service account office company manager secure security temp demo none null value string"
).split()
#: Words of the corpus that count as easily guessed: those that most documents hold.
FREQUENT_WORDS = 10_000
#: Characters of the longest part that is looked for; longer repeats are shortened first.
LONGEST_PART = 24
_CHOSEN = {word: i + 1 for i, word in enumerate(CHOSEN_WORDS)}
_LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
# Rows of neighbouring keys, and the sequences that people type.
_WALKS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
_STEPS = {pair for row in _WALKS for pair in (*zip(row, row[1:]), *zip(row[1:], row))}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)[01]?\d\1[0-3]?\d)?|[0-3]?\d([-/.])[01]?\d\2(?:19|20)?\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
# Words as prose has them, joined by hyphens or apostrophes.
_PROSE = re.compile(r"[^\W\d_]+(?:[-'’/][^\W\d_]+)*")
# What masking leaves in place of a value.
_MASKS = frozenset(f"[{kind}]" for kind in KINDS)


class Span(NamedTuple):
    """A find in code points; ``secret`` is where its confidential part starts."""

    start: int
    kind: int
    end: int
    secret: int


def _parts(near: str, ranks: dict[str, int]) -> Iterator[tuple[int, float]]:
    """(length, cost) of the parts that ``near`` starts with, each of ``LONGEST_PART`` characters at most."""
    lower = near.lower()
    if len(lower) != len(near):
        lower = near
    plain = lower.translate(_LOOKALIKES)
    last = min(len(near), LONGEST_PART)
    yield 1, 1.0
    for end in range(3, last + 1):
        rank = ranks.get(plain[:end])
        if rank:
            yield end, math.log10(rank + 1) + 0.5 * (near[:end] != lower[:end]) + 0.5 * (lower[:end] != plain[:end])
    end = 1
    while end < last and (lower[end - 1], lower[end]) in _STEPS:
        end += 1
        if end >= 3:
            yield end, math.log10(2 * 47 * end)
    found = _DATE.match(lower)
    if found:
        yield found.end(), math.log10(366 * 150)
    found = _REPEAT.match(near, 0, last)
    if found and found.end() > 2:
        yield found.end(), len(found[1]) + math.log10(found.end() // len(found[1]))
    # Pronounceable runs: groups of up to three vowels or consonants in turn.
    groups = length = 0
    vowel = None
    for end, letter in enumerate(lower[:last], 1):
        length = length + 1 if vowel == (letter in "aeiouy") else 1
        if length > 3 or not letter.isalpha():
            break
        groups += length == 1
        vowel = letter in "aeiouy"
        if groups >= 3:
            yield end, max(6.0, 0.5 * end)


def guess_cost(value: str, ranks: dict[str, int] = _CHOSEN, enough: float = math.inf) -> float:
    """Powers of ten of guesses for the cheapest way to cut ``value`` into parts.

    ``ranks`` gives words their place in a list of frequent ones.  A
    brute-force character costs a factor of ten, and every other part after
    the first doubles the guesses, for the ways to combine parts.  A
    pronounceable run costs as much as a rare word, and more when it is longer
    than a word.  Long repeats are shortened first.  The search ends once the
    cost is certain to reach ``enough``, with a cost between that and the true
    one.
    """
    best = [0.0]
    begin = 0
    while begin < len(value):
        # No part is longer than this stretch, so every way to cut the value ends a part in it.
        least = min(best[max(0, begin + 1 - LONGEST_PART) : begin + 1])
        if least >= enough:
            return least
        repeat = _REPEAT.match(value, begin)
        if repeat and repeat.end() - begin > 2 * LONGEST_PART:
            unit = len(repeat[1])
            value = value[:begin] + value[repeat.end() - LONGEST_PART // unit * unit :]
        best += [math.inf] * (begin + LONGEST_PART + 1 - len(best))
        for length, cost in _parts(value[begin : begin + LONGEST_PART], ranks):
            join = math.log10(2) if begin and length > 1 else 0.0
            best[begin + length] = min(best[begin + length], best[begin] + join + cost)
        begin += 1
    return best[len(value)]


def _is_prose(word: str) -> bool:
    """Whether ``word`` reads like a word or compound of a sentence, such as 'well-established'.

    Compounds have at most two words of more than three letters.
    """
    if not _PROSE.fullmatch(word):
        return False
    parts = re.split("[-'’/]", word)
    return sum(len(part) > 3 for part in parts) <= 2 and all(
        len(part) <= 20 and part[1:] == part[1:].lower() and not re.search("[bcdfghjklmnpqrstvwxz]{6}", part.lower()) for part in parts
    )


def _password(value: str, ranks: dict[str, int]) -> str:
    """``value`` without the punctuation of the text around it, or nothing if it is easily guessed.

    Punctuation after a word ends a sentence; elsewhere it counts as part of
    the value where the value would be too short without it.
    """
    word = value.rstrip(".,;:!?)")
    if word in _MASKS or _is_prose(word):
        return ""
    ways = (value.rstrip(".,;:)"), value)
    return next((way for way in ways if guess_cost(way, ranks, LEAST_COST) >= LEAST_COST), "")


def frequent_words(docs: DataFrame, size: int = FREQUENT_WORDS) -> dict[str, int]:
    """The rank of the ``size`` words that most of ``docs`` hold, after those that people choose as passwords.

    Every text is counted; a word has 4 to ``LONGEST_PART`` letters.
    """
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}]+"))
    counts = docs.select(F.explode(words).alias("word")).filter(F.length("word").between(4, LONGEST_PART)).groupBy("word").count()
    counts = write_table(counts.filter("count > 1"), new_run_dir(docs.sparkSession, "words"))
    # How many words reach each count tells from which count on they are among the first; only those are sorted.
    higher = F.sum("words").over(Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1))
    levels = counts.groupBy("count").agg(F.count("*").alias("words")).withColumn("higher", F.coalesce(higher, F.lit(0)))
    least = levels.filter(F.col("higher") < size).agg(F.min("count")).first()[0] or 0
    first = counts.filter(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(size)
    ranked = [r["word"] for r in first.collect()]
    return {word: i + 1 for i, word in reversed(list(enumerate([*CHOSEN_WORDS, *ranked])))}


def find_secrets(text: str, ranks: dict[str, int] = _CHOSEN) -> list[Span]:
    """All spans of a text, by start and then in the order of ``KINDS``."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if any(word in lower for word in _CONTEXT_WORDS):
        known = list(spans)
        for match in _CONTEXT.finditer(text):
            start = match.start(match.lastindex)
            end = start + len(_password(match[match.lastindex], ranks))
            if start < end and not any(s.secret <= start and end <= s.end for s in known):
                spans.append(Span(start, 3, end, start))
    return sorted(spans)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame, ranks: dict[str, int] = _CHOSEN) -> DataFrame:
    """One row per document: doc_id, counts per kind, base_sha256, spans.

    ``docs`` has doc_id and text; further columns are ignored.  ``ranks``
    holds the words that are easily guessed, see ``frequent_words``.  spans
    lists every find as kind:start:end in code points, end exclusive;
    base_sha256 is the digest of that list without passwords.  A null or empty
    text has no spans; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS[:3]), "base_sha256", "spans", "n_password"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py() or "", shared.value) for text in batch.column("text")]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed([s for s in spans if s.kind < 3]).encode()).hexdigest() for spans in found]
            columns = [batch.column("doc_id"), *counts[:3], pa.array(digests, pa.string()), pa.array(map(_listed, found), pa.string()), counts[3]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kinds = {"doc_id": "long", "base_sha256": "string", "spans": "string"}
    return texts.mapInArrow(scan, ", ".join(f"{name} {kinds.get(name, 'long')}" for name in names))


def masked(text: str, ranks: dict[str, int] = _CHOSEN) -> str:
    """The text with the confidential part of every find replaced by its kind in brackets.

    Overlapping finds are replaced as one, by the kind of the first.
    """
    out, at = [], 0
    for span in sorted(find_secrets(text, ranks), key=lambda s: s.secret):
        if span.end > at:
            if span.secret >= at:
                out += [text[at : span.secret], f"[{KINDS[span.kind]}]"]
            at = span.end
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, ranks: dict[str, int] = _CHOSEN) -> DataFrame:
    """``docs`` with secrets masked in ``text``; null texts and all other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else masked(t, shared.value) for t in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
