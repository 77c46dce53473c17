"""Word shingle sets of whole texts, hashed in bulk with NumPy.

Words are the runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  A text's set holds
the 64-bit hashes of its distinct five-word shingles; a text of one to four
words has one element for the whole sequence, a text without words none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
    dtype=np.uint64,
)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses, up to n."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in bytes that begin and end with white space."""
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    sums = np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], dtype=np.uint64)
    lengths = (ends - starts).astype(np.uint64)
    return starts, mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts] + lengths)


def _sets_of_chunk(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    starts, words = _word_hashes(data)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]) + 1)
    n = len(words) - SHINGLE_WORDS + 1
    if n > 0:
        rolled = words[:n] * _ORDER[0]
        for k in range(1, SHINGLE_WORDS):
            rolled = rolled + words[k : k + n] * _ORDER[k]
        rolled = mix(rolled)
    for first, last in zip(bounds[:-1], bounds[1:]):
        count = int(last - first)
        if count >= SHINGLE_WORDS:
            yield np.unique(rolled[first : last - SHINGLE_WORDS + 1])
        elif count:
            whole = (words[first:last] * _ORDER[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted shingle-hash set of every text; null counts as empty."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(raw) > CHUNK_BYTES:
            yield from _sets_of_chunk(chunk)
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw) + 1
    if chunk:
        yield from _sets_of_chunk(chunk)
