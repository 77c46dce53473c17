"""Token ids worked out once per distinct word, remembered as long as the word stays in use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of words that a process remembers.
REMEMBERED_CHARACTERS = 10_000_000


class WordMemory:
    """Looks up ids of words; ``learn`` gives those of new words, in their order, as little-endian unsigned 32-bit integers.

    When the memory is full, it forgets the words that the present texts
    don't use.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]], limit: int = REMEMBERED_CHARACTERS):
        self._learn = learn
        self._limit = limit
        self._held = 0
        self._known: dict[str, bytes] = {}

    def _of_distinct(self, words: list[str]) -> list[bytes]:
        known = self._known
        new = [word for word in words if word not in known]
        self._held += sum(map(len, new))
        if self._held > self._limit:
            known = self._known = {word: known[word] for word in words if word in known}
            self._held = sum(map(len, words))
        known.update(zip(new, self._learn(new)))
        return list(map(known.__getitem__, words))

    def ids(self, texts: pa.ListArray) -> list[bytes]:
        """For texts cut into words, the joined ids of their words."""
        coded = texts.flatten().dictionary_encode()
        found = pa.array(self._of_distinct(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        # The values of a new binary array lie side by side, so a text is a stretch of its buffer.
        words = found.take(coded.indices)
        _, starts, values = words.buffers()
        if not len(words):
            return [b""] * len(texts)
        cuts = np.frombuffer(starts, dtype=np.int64)[texts.offsets.to_numpy() - texts.offsets[0].as_py()].tolist()
        whole = memoryview(values) if values else memoryview(b"")
        return [bytes(whole[a:b]) for a, b in zip(cuts, cuts[1:])]


def slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Runs of texts of about ``size`` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(at, stop - at)
        at = stop
