"""Corpus preparation from raw documents to token ids, stage by stage.

Every stage takes the session, the documents kept so far and the folder of input
tables.  ``run`` stores each result in the shared folder and reads it back, so a
lost executor costs at most one stage.

Documents are told apart by doc_id: of rows that repeat one a single row stays,
and rows without one are dropped by the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm import (decontamination, language_tagging, near_duplicates, pair_merging,
                           secret_scan)
from climalake.llm.queries import WORDS, tokenizer_path
from climalake.sources.tables import read_table
from climalake.workspace import new_folder

LEAST_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language, and name the language of the others.

    Documents that come without ``lang`` get the predicted one.  A document is
    dropped if it has no letter, or if no language accounts for ``LEAST_SCORE`` of
    its words; texts that mix languages stay.  If no document is labelled, every
    text with a letter counts as one in a language.
    """
    model = language_tagging.fit(docs)
    if not model.names:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    tagged = language_tagging.with_languages(docs.where("doc_id is not null"), model)
    return (tagged.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    return secret_scan.redact(docs, model).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return pair_merging.encode_texts(docs, tokenizer_path(WORDS)).withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = "{0}/{1}".format(folder, number)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
