"""The corpus operators applied to stored tables, with production parameters.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``.  Tokenizer files come from the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.llm import (decontamination, importance_sampling, language_tagging, metric_tree,
                           near_duplicates, pair_merging, pseudonyms, secret_scan, token_counts,
                           token_files, web_archives)
from climalake.llm.vectors import in_units
from climalake.sources.tables import read_table
from climalake.workspace import new_folder

CONTEXT_TOKENS = 4096
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path(PIECES),
                                       new_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document kept of each."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def document_token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and report each document's place in the stream."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_path(WORDS), path)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by linked pseudonyms.

    The key is the setting ``spark.climalake.pseudonymKey``; without one, runs
    share a published default, which links values but does not protect them.
    """
    key = spark.conf.get("spark.climalake.pseudonymKey", "unprotected")
    return pseudonyms.pseudonymise(read_table(spark, sf_dir, "documents"), key)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; one third is held out of the training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_tagging.fit(docs.where(~held_out))
    return language_tagging.tag_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "switches")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = read_table(spark, sf_dir, "documents")
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, model)
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(known), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    folder = new_folder(spark, "web-archives")
    index = web_archives.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return web_archives.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"),
                                      read_table(spark, sf_dir, "benchmark"))


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, reporting digests of both results."""
    path = tokenizer_path(WORDS)
    tokens = pair_merging.encode_texts(read_table(spark, sf_dir, "documents"), path)
    return pair_merging.decode_texts(tokens, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings most alike to every fiftieth one."""
    rows = in_units(read_table(spark, sf_dir, "embeddings"))
    tree = metric_tree.build(rows, new_folder(spark, "metric-tree"), most=5)
    return metric_tree.search(tree, rows.where("vec_id % 50 = 0"), 5)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, those like the benchmark more often."""
    return importance_sampling.draw(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
        new_folder(spark, "sample-weights"), percent=10, seed=2024, min_words=20)
