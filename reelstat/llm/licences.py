"""Licences in texts, by word-bigram overlap with licence templates.

Every line, sentence and paragraph is normalised and compared with the
templates by the Dice coefficient of their sets of word bigrams.  Notices
inside longer sentences are found in windows of a template's length that begin
with a word that templates begin with.  Two sets can only be similar when their
sizes are, so size bounds rule out most passages before bigrams are made, and
most templates after.  Names, versions and conditions must agree exactly.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.licence_texts import COMMON_PARTS, TELLING, TEMPLATES

#: Dice coefficient from which a passage counts as the template's licence.
LEAST_DICE = 0.8


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _template_bigrams(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def _windows(words: Column, starts: list[str], lengths: list[int]) -> Column:
    """All runs of ``words`` that begin with one of ``starts`` and have one of ``lengths``."""
    at = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.element_at(words, i).isin(starts))
    sizes = F.array(*map(F.lit, lengths))
    return F.flatten(F.transform(at, lambda i: F.transform(F.filter(sizes, lambda n: i + n <= F.size(words) + 1), lambda n: F.array_join(F.slice(words, i, n), " "))))


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(pairs)


def scan_licences(docs: DataFrame, templates=TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """One row per document and licence found: doc_id, licence, dice, n_passages, passage.

    ``docs`` has doc_id and text; further columns are ignored.  dice is the
    best coefficient of the licence's passages, n_passages how many different
    passages state it, not counting those inside others, and passage the best
    one in normalised form.  A passage goes to its most similar template, then
    to the first licence by name.  A null or empty text states none.
    """
    known = [(licence, words, _template_bigrams(words)) for licence, words in ((name, _template_words(text)) for name, text in templates)]
    every = sorted({pair for _, _, pairs in known for pair in pairs})
    # 2 * common >= least * (a + b) and common <= min(a, b) bound each size by the other.
    ratio = least / (2 - least)
    sizes = [len(pairs) for _, _, pairs in known]
    fewest, most = ratio * min(sizes), max(sizes) / ratio

    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.filter(functools.reduce(Column.__or__, (F.contains("text", F.lit(part)) for part in COMMON_PARTS)))
    paragraphs = F.split("text", r"\n\s*\n")
    passages = F.flatten(F.array(F.split("text", "\n"), paragraphs, F.split("text", r"(?<=[.!?])\s+|\n\s*\n")))
    whole = F.transform(passages, _normalised)
    starts, lengths = sorted({words[0] for _, words, _ in known}), sorted({len(words) for _, words, _ in known})
    rows = rows.select("doc_id", whole.alias("whole"), F.split(_normalised(F.col("text")), " ").alias("words"))
    parts = F.array(
        F.struct(F.lit(False).alias("cut"), F.array_distinct("whole").alias("texts")),
        F.struct(F.lit(True).alias("cut"), F.array_distinct(_windows(F.col("words"), starts, lengths)).alias("texts")),
    )
    rows = rows.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.cut", F.explode("part.texts").alias("passage"))
    rows = rows.select("doc_id", "cut", "passage", F.split("passage", " ").alias("words")).filter(F.size("words") > fewest)
    # Repeated bigrams count once, so a long passage is ruled out by its set, not by its words.
    rows = rows.withColumn("pairs", _bigrams(F.col("words"))).filter(F.size("pairs").between(fewest, most))
    common = F.size(F.filter("pairs", lambda pair: pair.isin(every)))
    rows = rows.filter(common >= ratio * F.size("pairs"))
    telling = F.array_sort(F.filter(F.array_union("words", "pairs"), lambda word: word.isin(sorted(TELLING))))
    rows = rows.withColumn("telling", telling)

    listed = F.array(
        *(
            F.struct(
                F.lit(name).alias("licence"), F.lit(len(words)).alias("n_words"), _texts(pairs).alias("own"),
                _texts(sorted(TELLING.intersection(words + pairs))).alias("telling"),
            )
            for name, words, pairs in known
        )
    )
    size = F.size("pairs")
    near = F.filter(
        listed,
        lambda t: (F.size(t["own"]) >= ratio * size) & (size >= ratio * F.size(t["own"]))
        & (t["telling"] == F.col("telling")) & (~F.col("cut") | (t["n_words"] == F.size("words"))),
    )
    scored = F.transform(
        near, lambda t: F.struct((-2.0 * F.size(F.array_intersect(F.col("pairs"), t["own"])) / (size + F.size(t["own"]))).alias("distance"), t["licence"].alias("licence"))
    )
    best = rows.select("doc_id", "passage", F.array_min(scored).alias("best")).filter(F.col("best.distance") <= -least)
    found = best.select("doc_id", F.col("best.licence").alias("licence"), (-F.col("best.distance")).alias("dice"), "passage")
    # A grant "or any later version" also holds the words of one for that version only.
    family = found.groupBy("doc_id", F.regexp_replace("licence", "-or-later$", "").alias("family"))
    finds = family.agg(F.collect_set(F.struct("licence", "dice", "passage")).alias("finds"))
    own = F.filter("finds", lambda f: ~F.exists("finds", lambda o: (o["licence"] != f["licence"]) & F.contains(o["passage"], f["passage"])))
    found = finds.select("doc_id", F.inline(own))
    found = found.groupBy("doc_id", "licence").agg(
        F.max("dice").alias("dice"), F.collect_set("passage").alias("all"), F.min_by("passage", F.struct(-F.col("dice"), "passage")).alias("passage")
    )
    outer = F.filter("all", lambda p: ~F.exists("all", lambda other: (other != p) & F.contains(other, p)))
    return found.select("doc_id", "licence", "dice", F.size(outer).cast("long").alias("n_passages"), "passage")
