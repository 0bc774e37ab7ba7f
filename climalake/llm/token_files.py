"""Token ids of a corpus in ORC files, in ascending document order.

Documents are range-partitioned on doc_id and sorted, so every file covers its
own span of ids.  ORC packs the id lists with run-length integer encoding, keeps
an index of the value range of every ``ROW_GROUP`` rows and a Bloom filter on
doc_id.  Readers take stripes in parallel, and a filter on doc_id skips the
stripes and row groups that cannot hold the wanted documents.

Each row also holds its position within its part; adding the totals of earlier
parts gives the offset in the whole token stream without a global sort.

A null text is an empty one: its row holds the end id only.  Rows that repeat a
doc_id are kept, next to each other.  An empty table gives files without rows.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climalake.llm.batches import slices
from climalake.llm.words import WordTokens
from climalake.llm.worker_memory import remembered

ROW_GROUP = 1000
SLICE_BYTES = 1 << 22
TOGETHER = 50
WORD_LIMIT = 800_000
_FILE = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def _word_tokens(tokenizer_path: str) -> WordTokens:
    """An encoder of words with the tokenizers library.

    A call for each word costs more than its encoding.  Where the vocabulary marks
    word ends, words of letters are encoded many at a time and cut apart there.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[[i for word, i in vocabulary.items() if suffix and word.endswith(suffix)]] = True

    def one_by_one(words: list[str]) -> list[bytes]:
        return [array("I", one.ids).tobytes()
                for one in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(words: list[str]) -> list[bytes]:
        plain = [word for word in words if word.isalpha()]
        groups = [" ".join(plain[at:at + TOGETHER]) for at in range(0, len(plain), TOGETHER)]
        ids = np.array([i for group in tokenizer.encode_batch_fast(groups, add_special_tokens=False)
                        for i in group.ids], np.uint32)
        ends = 4 * (np.flatnonzero(ends_word[ids]) + 1)
        if len(ends) != len(plain):
            return one_by_one(words)
        data = ids.tobytes()
        known = dict(zip(plain, (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        others = [word for word in words if word not in known]
        known.update(zip(others, one_by_one(others)))
        return [known[word] for word in words]
    return WordTokens(encode, WORD_LIMIT)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode every text, append ``end_id`` and write the ids to ORC files at ``path``.

    The tokenizer must be one that ``words.WordTokens`` serves.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        before = 0
        words = remembered(__name__, tokenizer_path, lambda: _word_tokens(tokenizer_path))
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                ids = [x + end for x in words.of_texts(batch["text"].to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], pa.array(before + ends - sizes),
                     pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), values)],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                before += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, _FILE)
     .write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", ROW_GROUP).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows doc_id, start (position of the first id in the whole stream) and ids."""
    files = spark.read.orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    # One row for each writing task, so its size is bounded by the number of files.
    return files.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and the CRC-32 of their 32-bit little-endian form."""
    def check(batches):
        for batch in batches:
            lists = batch["ids"]
            ends, flat = lists.offsets.to_numpy(), np.asarray(lists.values, "<i4")
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return tokens.select("doc_id", "start", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")
