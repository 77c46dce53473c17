"""Corpus jobs over a folder of Parquet tables, one per operator.

Each takes (spark, folder) and returns a DataFrame.  Vocabulary files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    exact_duplicates as exact,
    fill_in_middle,
    licences,
    main_text,
    near_duplicates as near,
    packing,
    quality,
    secrets,
    sentencepiece_backend,
    token_files,
    token_rollup,
    vector_codes,
    vector_search,
)
from reelstat.operators.persist import lookup, new_run_dir, write_table
from reelstat.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
SENTENCEPIECE = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents", ("doc_id", "text", *columns))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer version.

    A first batch adds every document with a quick estimate from its length,
    a second one revises the estimates by exact counts.
    """
    run = new_run_dir(spark, "tokens")
    counts = token_rollup.count_tokens(_documents(spark, folder, "source", "lang"), vocabulary(BYTE_BPE))
    counts = write_table(counts.withColumn("tokenizer", F.lit("byte_bpe_50k")), f"{run}/counts")
    estimate = F.ceil(F.col("n_chars") / 4)
    rollup = token_rollup.TokenRollup(spark, f"{run}/rollup")
    rollup.commit("estimated", token_rollup.inserted(counts, estimate))
    rollup.commit("counted", token_rollup.revised(counts, estimate, "n_tokens"))
    return rollup.totals()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_documents(spark, folder), vocabulary(BYTE_BPE))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages", ("page_id", "url", "html")))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return licences.scan_licences(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, tokens and passwords in every document."""
    docs = _documents(spark, folder)
    return secrets.scan_secrets(docs, secrets.frequent_words(docs))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids as count and checksum, with the outcome of both checks."""
    encoded = sentencepiece_backend.encode_documents(_documents(spark, folder), vocabulary(SENTENCEPIECE))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "same_ids", "round_trip")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact.exact_duplicates(_documents(spark, folder))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the component of near duplicates it belongs to."""
    return near.near_duplicates(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = vector_search.whole_numbers(read_table(spark, folder, "embeddings", ("vec_id", "embedding")))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def held_out(doc_id):
    """Whether a document's label is kept from learning: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> quality.Model | None:
    """The quality model of a folder's labels, without those held out."""
    labels = read_table(spark, folder, "labels", ("doc_id", "quality")).filter(~held_out(F.col("doc_id")))
    return quality.fit(_documents(spark, folder), labels.withColumnRenamed("quality", "label"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out."""
    scored = quality.score_documents(_documents(spark, folder), quality_model(spark, folder))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def token_ids_on_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the written token files, read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), vocabulary(WORD_BPE), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read_token_files(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with checksums of the result and of the text rebuilt from it."""
    made = fill_in_middle.rearrange_documents(_documents(spark, folder))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, its error and that of all vectors with its label, and a checksum of the codebooks."""
    run = new_run_dir(spark, "codes")
    vectors = vector_codes.whole_vectors(read_table(spark, folder, "embeddings", ("vec_id", "label", "embedding")))
    vectors = vector_codes.same_length(write_table(vectors, f"{run}/vectors"))
    books = vector_codes.fit_codebooks(vectors)
    coded = write_table(vector_codes.encode_vectors(vectors, books), f"{run}/codes")
    labels = write_table(coded.groupBy("label").agg(F.sum("error").alias("label_error")), f"{run}/labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return lookup(coded, labels, "label", rows=labels.count()).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
