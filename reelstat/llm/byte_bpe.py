"""Byte-level BPE token ids of whole texts.

The vocabulary is read from a ``tokenizers`` JSON file and applied by
``tiktoken``, which gives the same ids several times faster.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_symbol() -> dict[str, int]:
    """JSON vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def load(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file; a special token's string in a text is that token."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str | None) -> np.ndarray:
    """Token ids as little-endian unsigned 32-bit integers; a null text has none."""
    return np.array(load(path).encode(text or "", allowed_special="all"), dtype="<u4")
