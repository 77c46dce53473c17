"""Text quality by nearest labelled neighbours in a latent semantic space.

A text is described by the shapes of its words (letter case, digits,
punctuation), of its word pairs, and by words said twice in a row.  Shapes
don't depend on language or topic.  A bounded sample of labelled texts is
weighted by inverse document frequency and reduced by a singular value
decomposition.  Its vectors are broadcast; every document is compared with all
of them by cosine, in blocks, and its nearest neighbours vote with their
similarity.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts per class that the model is fitted on.
EXAMPLES_PER_CLASS = 1024
TERMS = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
#: Power of the cosine that weights a neighbour's vote.
SHARPNESS = 4
ACCEPT_SCORE = 0.7
_BLOCK = 256

# Every byte as white space, small letter (also parts of non-ASCII characters), capital, digit, or itself.
_CLASSES = bytes(
    32 if b in b" \t\n\x0b\x0c\r" else 97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
    for b in range(256)
)
_MERGED = np.isin(np.arange(256), (97, 65, 48))


class Model(NamedTuple):
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def term_weights(text: str) -> np.ndarray:
    """Damped counts of hashed shape terms over the whole text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_CLASSES) + b" ", dtype=np.uint8)
    keep = np.ones(len(raw), dtype=bool)
    keep[1:] = (raw[1:] != raw[:-1]) | ~_MERGED[raw[1:]]
    shapes = raw[keep].tobytes().split()
    counts = np.zeros(TERMS, dtype=np.float32)
    for shape, n in Counter(shapes).items():
        counts[zlib.crc32(shape) % TERMS] += n
    for (first, second), n in Counter(zip(shapes, shapes[1:])).items():
        counts[zlib.crc32(first + b" " + second) % TERMS] += n
    words = text.split()
    counts[zlib.crc32(b"again") % TERMS] += sum(map(operator.eq, words, words[1:]))
    return np.log1p(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [term_weights(text.as_py() or "").tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.binary())], names=["label", "terms"])


def fit(docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> Model | None:
    """A model from labelled texts, or None when no labelled text is given.

    ``labels`` has doc_id and label (0 or 1); other labels and nulls are left
    out.  At most ``examples_per_class`` rows of each label are used, picked
    by a hash of doc_id.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).filter("doc_id is not null")
    picked = [labels.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_class) for k in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(sample, "doc_id")
    rows = texts.select("text", "label").mapInArrow(_terms_of, "label int, terms binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], bytes(r["terms"])))
    weights = np.array([np.frombuffer(r["terms"], dtype=np.float32) for r in rows])
    rarity = np.log((1 + len(rows)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32)
    scaled = _unit(weights * rarity)
    values, vectors = np.linalg.eigh(scaled @ scaled.T)
    top = np.argsort(-values)[:DIMENSIONS]
    top = top[values[top] > 1e-6 * max(values.max(), 1e-12)]
    projection = (scaled.T @ vectors[:, top] / np.sqrt(values[top])).astype(np.float32)
    examples = _unit(scaled @ projection)
    return Model(rarity[:, None] * projection, examples, np.array([r["label"] for r in rows], dtype=np.float32))


def score_texts(model: Model | None, texts: list[str]) -> np.ndarray:
    """The share of label 1 among the nearest examples, weighted by similarity.

    The nearest are ``NEIGHBOURS`` examples and all that are as near as the
    last of them.  A text that resembles no example gets the share of label 1
    among all examples, and 1 when there are none.
    """
    if model is None:
        return np.ones(len(texts))
    scores = [np.empty(0)]
    for at in range(0, len(texts), _BLOCK):
        terms = np.array([term_weights(text) for text in texts[at : at + _BLOCK]])
        cosines = np.maximum(_unit(terms @ model.projection) @ model.examples.T, 0)
        k = min(NEIGHBOURS, cosines.shape[1])
        least = np.partition(cosines, -k, axis=1)[:, -k, None]
        votes = np.where(cosines >= least, cosines, 0) ** SHARPNESS
        total = votes.sum(axis=1)
        share = votes @ model.labels / np.where(total > 0, total, 1)
        scores.append(np.where(total > 0, share, model.labels.mean()))
    return np.clip(np.concatenate(scores), 0, 1)


def score_documents(docs: DataFrame, model: Model | None, name: str = "quality_score") -> DataFrame:
    """``docs`` with their score in a double column ``name``; a null text counts as empty.

    Documents keep all their other columns and repeated rows get the same
    score; an earlier column ``name`` is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(shared.value, [text.as_py() or "" for text in batch.column(batch.schema.get_field_index("text"))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])

    schema = docs.select("*", F.lit(0.0).alias(name)).schema
    return docs.mapInArrow(score, schema)
