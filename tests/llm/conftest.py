import os

import pytest
from pyspark.sql import SparkSession

ODD_TEXTS = [
    None, "", " \t\n ", "one", "one two three", "a b c d e", "A b c d E", "a b c d e\n",
    "same words here for all of us", "same words here for all of us", "é è ü ß ñ", "\x00\x1c x y",
    "x" * 5000, "word " * 3000, "İstanbul ΣΑΣ Σ", "1234 5678 !!! ???",
]


@pytest.fixture()
def odd_docs(spark: SparkSession):
    """Rows made up for the tests: nulls, repeats, very long words, and clashing column names."""
    rows = [(i, t, "k", 1, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, key string, n_tokens int, content string").repartition(3)


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def documents(spark: SparkSession, data_root: str):
    return spark.read.parquet(data_root + "/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
