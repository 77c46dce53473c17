import os

import pytest


@pytest.fixture(scope="session")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls everywhere, empty and very long texts, repeated rows, and extra columns with working names."""
    texts = [
        (1, "one two three four five six seven"), (2, " One two  three\nfour five six seven "), (3, None), (4, ""), (5, "short"),
        (6, "short"), (6, "short"), (None, "no id here at all, five words"), (7, "word " * 60_000), (8, "日本語 ünï \x00 🙂"), (9, " \t\n "),
    ]
    rows = [(i, t, None, "kept?", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, bucket int, component long")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")
