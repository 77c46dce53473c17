"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer.  Its pieces, scores and settings are read
here and rebuilt as a ``tokenizers`` pipeline: normaliser, the marker that
stands for a space, unigram scores or BPE merges, and byte fallback.  Texts
are encoded in multithreaded batches and compared with ``sentencepiece``.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from reelstat.llm.word_memory import WordMemory, slices

MARKER = "▁"
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _BPE = 1, 2
# Flags above all ids: the libraries give a unit different ids; its ids decode to something else.
_DIFFERS, _ALTERED = 1 << 31, 1 << 30


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol-buffer message; fixed-size values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


class Model:
    """What a SentencePiece model file says: pieces as (text, score, kind) and settings."""

    def __init__(self, raw: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normaliser: dict = {}
        for field, value in _fields(raw):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                self.pieces.append((piece[1].decode("utf-8"), score, piece.get(3, _NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        self.kind = trainer.get(3, _UNIGRAM)
        self.unknown_id = trainer.get(40, 0)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.character_map = normaliser.get(2, b"")
        self.leading_space = bool(normaliser.get(3, 1))
        self.single_spaces = bool(normaliser.get(4, 1))


def _merges(model: Model) -> list[tuple[str, str]]:
    """Pairs that BPE joins, best score of the joined piece first."""
    ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    pairs = [
        (-score, ids[text[:cut]], ids[text[cut:]], text[:cut], text[cut:])
        for text, score, kind in model.pieces
        if kind in (_NORMAL, _USER_DEFINED)
        for cut in range(1, len(text))
        if text[:cut] in ids and text[cut:] in ids
    ]
    return [pair[3:] for pair in sorted(pairs)]


def build_tokenizer(model: Model) -> Tokenizer:
    """A ``tokenizers`` pipeline for words that already carry their marker."""
    if model.kind == _UNIGRAM:
        scored = [(text, score) for text, score, _ in model.pieces]
        core = models.Unigram(scored, model.unknown_id, model.byte_fallback)
    elif model.kind == _BPE:
        core = models.BPE(
            {text: i for i, (text, _, _) in enumerate(model.pieces)}, _merges(model),
            unk_token=model.pieces[model.unknown_id][0], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


def build_normaliser(model: Model) -> normalizers.Normalizer | None:
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.single_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    return normalizers.Sequence(steps) if steps else None


class Codec:
    """Encodes and decodes texts with one model file.

    Texts are cut into units that no piece reaches across: a run of markers
    and the word after it.  Each distinct unit is encoded once, decoded again
    and compared with the ids that ``sentencepiece`` gives it.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = Model(file.read())
        self.tokenizer = build_tokenizer(self.model)
        self.normaliser = build_normaliser(self.model)
        self.reference = sentencepiece.SentencePieceProcessor(model_file=path)
        self.surface = [text if kind in (_NORMAL, _USER_DEFINED) else "" for text, _, kind in self.model.pieces]
        inner = any(MARKER in text.lstrip(MARKER) for text, _, _ in self.model.pieces)
        # ``sentencepiece`` can't be given a marker alone if it strips spaces and adds none.
        whole = inner or self.model.single_spaces and not self.model.leading_space
        self.units = re.compile(".+" if whole else f"{MARKER}*[^{MARKER}]+|{MARKER}+", re.S)
        self.memory = WordMemory(self._learn)

    def normalised(self, text: str) -> str:
        """The text as the model's pieces spell it."""
        if self.normaliser:
            text = self.normaliser.normalize_str(text)
        return (MARKER if self.model.leading_space and text else "") + text.replace(" ", MARKER)

    def _decodes(self, ids: list[int], unit: str) -> bool:
        if "".join([self.surface[i] for i in ids]) == unit:
            return True
        return self.tokenizer.decode(ids, skip_special_tokens=False) == unit.replace(MARKER, " ")

    def _learn(self, units: list[str]) -> list[bytes]:
        """Ids of new units; the first id of a unit carries the flags of failed checks."""
        ours = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        given = int(self.model.leading_space)
        theirs = self.reference.encode([unit.replace(MARKER, " ")[given:] for unit in units], num_threads=1)
        ids = []
        for unit, own, other in zip(units, ours, theirs):
            # A marker alone stands for a space at the end of a text, and is then a piece of its own.
            flags = (own != (other or [self.reference.piece_to_id(unit)])) * _DIFFERS | (not self._decodes(own, unit)) * _ALTERED
            ids.append(array("I", [own[0] | flags, *own[1:]] if flags else own).tobytes())
        return ids

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """Per text: ids as little-endian unsigned 32-bit integers, whether both libraries agree, and whether decoding gives the text back.

        The libraries agree on a text when they normalise it alike and agree
        on its units.
        """
        plain = [self.normalised(text) for text in texts]
        found = self.memory.ids(pa.array([self.units.findall(text) for text in plain], pa.list_(pa.string())))
        same, back = [], []
        for at, (text, own) in enumerate(zip(texts, plain)):
            ids = np.frombuffer(found[at], dtype="<u4")
            flags = int(np.bitwise_or.reduce(ids, initial=0))
            if flags & (_DIFFERS | _ALTERED):
                found[at] = (ids & ~np.uint32(_DIFFERS | _ALTERED)).tobytes()
            same.append(not flags & _DIFFERS and self.reference.normalize(text) == own)
            back.append(not flags & _ALTERED and MARKER not in text and own[self.model.leading_space :].replace(MARKER, " ") == text)
        return found, same, back

    def decode(self, ids: list[bytes]) -> list[str]:
        lists = [np.frombuffer(raw, dtype="<u4").tolist() for raw in ids]
        texts = self.tokenizer.decode_batch(lists, skip_special_tokens=False)
        return [t[1:] if self.model.leading_space and t.startswith(" ") else t for t in texts]


@functools.lru_cache(maxsize=2)
def load(path: str) -> Codec:
    # Spark runs a worker per core, so each needs few threads of its own.
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    return Codec(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, ids, same_ids, round_trip.

    ``docs`` has doc_id and text; ``model`` is a model file that every
    executor can read.  ids are little-endian unsigned 32-bit integers;
    same_ids says whether ``sentencepiece`` gives the text the same ids, and
    round_trip whether decoding gives the text back.  A null or empty text has
    no ids; repeated rows are encoded as often as they occur.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                ids, same, back = codec.encode([text or "" for text in texts.to_pylist()])
                columns = [batch.column("doc_id").slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(same), pa.array(back)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "same_ids", "round_trip"])
                at += len(texts)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, same_ids boolean, round_trip boolean")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of rows with doc_id and ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = load(model).decode([ids.as_py() or b"" for ids in batch.column("ids")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")
