"""Token counts of whole texts, kept in a cache of content digests.

Counting tokens is the costly step, and a corpus holds the same text again and
again, within one delivery and from one delivery to the next.  So counts are
stored under the SHA-256 of the content and of the tokenizer: a run joins its
texts to the stored counts, encodes each distinct missing text once, and appends
the new counts.  A new tokenizer file or library release starts a new part of
the cache.

A null text counts as an empty one and has no tokens.  Repeated rows are each
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.llm.batches import map_texts
from climalake.llm.worker_memory import remembered
from climalake.workspace import new_folder

_CACHE = "content binary, n_tokens long"


def _processor(model_path: str) -> sentencepiece.SentencePieceProcessor:
    return remembered(__name__, model_path,
                      lambda: sentencepiece.SentencePieceProcessor(model_file=model_path))


def tokenizer_version(model_path: str) -> str:
    """Digest of everything that decides a text's tokens: model file and library."""
    release = sentencepiece.__version__.encode()
    return hashlib.sha256(Path(model_path).read_bytes() + release).hexdigest()


def _encoded(texts: DataFrame, model_path: str) -> DataFrame:
    """Token counts of the ``text`` column beside its ``content`` digest."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _processor(model_path).encode(batch["text"].to_pylist(), num_threads=1)
        return pa.RecordBatch.from_arrays(
            [batch["content"], pa.array([len(x) for x in ids], pa.int64())],
            names=["content", "n_tokens"])
    return map_texts(texts.select("content", "text"), count, _CACHE)


def count_tokens(docs: DataFrame, model_path: str, cache: str) -> DataFrame:
    """Columns doc_id, n_bytes and n_tokens for every row of ``docs``.

    ``cache`` is a folder on shared storage; it is created on first use and
    grows by the texts it did not hold.
    """
    spark = docs.sparkSession
    stored = "{0}/tokenizer={1}".format(cache.rstrip("/"), tokenizer_version(model_path))
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(stored)

    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    keys = new_folder(spark, "token-counts")
    whole.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")) \
        .write.parquet(keys)
    keyed = spark.read.parquet(keys)

    missing = (keyed.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
               .join(spark.read.parquet(stored), "content", "left_anti"))
    one_each = whole.doc_id.eqNullSafe(missing.doc_id) & (whole.content == missing.content)
    _encoded(whole.join(missing, one_each, "left_semi"), model_path) \
        .write.mode("append").parquet(stored)

    counts = spark.read.parquet(stored).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
