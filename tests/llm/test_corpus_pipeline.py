"""Rows made up for the test pass all stages together with stored documents."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from climalake.llm.queries import WORDS, tokenizer_path


def test_stages_drop_and_redact_planted_documents(spark, data_root, documents, scratch):
    benchmark = spark.read.parquet(data_root + "/sf0.001/benchmark.parquet")
    item = next(r.text for r in benchmark.collect() if r.text and len(r.text.split()) >= 20)
    draw = random.Random(3)
    prose = [" ".join("".join(draw.choices("aeinorst", k=6)) for _ in range(90)) for _ in range(3)]
    first = 10 ** 9
    planted = [
        (None, prose[0]), (first, None), (first + 1, "12 34 !"),
        (first + 2, prose[0]), (first + 2, prose[0]), (first + 3, prose[0] + " more"),
        (first + 4, prose[1] + " " + item),
        (first + 5, prose[2] + " password = abcdef99"),
    ]
    rows = spark.createDataFrame(planted, "doc_id long, text string")
    documents.unionByName(rows, allowMissingColumns=True).write.parquet(scratch + "/documents.parquet")
    benchmark.write.parquet(scratch + "/benchmark.parquet")

    kept = corpus_pipeline.run(spark, scratch)
    got = {r.doc_id: r.ids for r in kept.where("doc_id is null or doc_id >= {0}".format(first)).collect()}
    encode = Tokenizer.from_file(tokenizer_path(WORDS)).encode
    assert got == {first + 2: encode(prose[0], add_special_tokens=False).ids,
                   first + 5: encode(prose[2] + " [secret]", add_special_tokens=False).ids}
    assert kept.count() == kept.select("doc_id").distinct().count()


def test_documents_without_any_language_label_stay_if_they_have_letters(spark, odd_docs, scratch):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    docs = docs.unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        r.doc_id for r in odd_docs.collect() if any(map(str.isalpha, r.text or "")))


def test_language_stage_names_unlabelled_documents(spark, documents, scratch):
    """The label of every other document is taken away for the test."""
    docs = documents.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    right = kept.where("doc_id % 2 = 1 and length(text) > 200").join(
        documents.select("doc_id", F.col("lang").alias("true")), "doc_id").agg(
            F.avg((F.col("lang") == F.col("true")).cast("int")), F.count("lang")).first()
    assert right[0] > 0.95 and right[1] > 20
