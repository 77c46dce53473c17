"""Fill-in-the-middle training texts, cut between words.

A text's characters are classed by whether they end a word.  A wavelet matrix
over the classes counts, for any position, the words that end before it, and
bisection on these counts finds where a cut after so many words lies.  The part
between two cuts moves to the end, behind markers, so that a model learns to
fill gaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, how many are rearranged, and how many of those start with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80
SEED = 42

# Classes of characters.
_INNER, _BLANK, _WORD_END, _LAST_BLANK = range(4)


class _Bits:
    """Bits with the number of ones before every 64th of them."""

    def __init__(self, bits: np.ndarray):
        raw = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        self._words.view(np.uint8)[: len(raw)] = raw
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def rank(self, at: int) -> int:
        """Ones among the first ``at`` bits."""
        word, bit = divmod(at, 64)
        return int(self._before[word]) + (int(self._words[word]) & (1 << bit) - 1).bit_count()


class WaveletMatrix:
    """Counts of symbols below ``2**levels`` in any prefix of a sequence.

    Each level holds one bit of every symbol, highest first; symbols with a
    zero there come first on the next level, in unchanged order.
    """

    def __init__(self, symbols: np.ndarray, levels: int):
        self._levels: list[tuple[int, _Bits, int]] = []
        for shift in reversed(range(levels)):
            ones = (symbols >> shift & 1).astype(bool)
            self._levels.append((shift, _Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: int) -> int:
        """How often ``symbol`` occurs among the first ``at`` symbols."""
        low, high = 0, at
        for shift, bits, zeros in self._levels:
            if symbol >> shift & 1:
                low, high = zeros + bits.rank(low), zeros + bits.rank(high)
            else:
                low, high = low - bits.rank(low), high - bits.rank(high)
        return high - low


class Words:
    """A text as units: white space and the word after it, or white space at the end."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        blank = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
        classes = np.where(blank, _BLANK, _INNER).astype(np.uint8)
        classes[~blank & np.append(blank[1:], np.ones(min(1, len(codes)), dtype=bool))] = _WORD_END
        if len(codes) and blank[-1]:
            classes[-1] = _LAST_BLANK
        self._classes = WaveletMatrix(classes, levels=2)
        self._length = len(codes)
        self.count = self.ended(self._length)

    def ended(self, at: int) -> int:
        """Units that end within the first ``at`` characters."""
        return self._classes.rank(_WORD_END, at) + self._classes.rank(_LAST_BLANK, at)

    def end_of(self, units: int) -> int:
        """The shortest prefix, in characters, that holds so many whole units."""
        low, high = 0, self._length
        while low < high:
            middle = (low + high) // 2
            if self.ended(middle) < units:
                low = middle + 1
            else:
                high = middle
        return low


class Rearranged(NamedTuple):
    output: str
    form: str
    n: int
    prefix_chars: int | None
    middle_chars: int | None


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 that depend on the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in (0, 4, 8, 12)]


def rearrange(doc_id: int | None, text: str) -> Rearranged:
    """The text with its middle at the end, or unchanged in form 'plain'."""
    words = Words(text)
    first, second, whether, which = draws(doc_id)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= REARRANGED:
        return Rearranged(text, "plain", words.count, None, None)
    start, end = (words.end_of(draw) for draw in sorted((first % (words.count + 1), second % (words.count + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if which % 100 < SUFFIX_FIRST:
        return Rearranged(f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", words.count, start, end - start)
    return Rearranged(f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", words.count, start, end - start)


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def rearrange_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output, restored.

    ``docs`` has doc_id and text; further columns are ignored.  n counts the
    words, with white space at the end as one more.  form is 'psm' (prefix,
    suffix, middle), 'spm' (suffix first) or 'plain': about half of all texts,
    empty ones, and those that hold a marker stay plain, with null lengths.
    restored is the text rebuilt from output and form.  A null text counts as
    empty, rows that repeat a doc_id get the same draws, and a null doc_id has
    draws of its own.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = [rearrange(i.as_py(), text.as_py() or "") for i, text in zip(part.column("doc_id"), part.column("text"))]
                columns = [pa.array([getattr(m, name) for m in made], kind) for name, kind in fields]
                restored = pa.array([restore(m.output, m.form) for m in made], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, restored], names=["doc_id", *(name for name, _ in fields), "restored"])

    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string")
