import itertools

import numpy as np
from pyspark.sql import functions as F

from climalake.llm.language_tagging import WordScores, fit, marginals, tag_documents


def test_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.Generator(np.random.PCG64(2))
    scores, links = draw.random((5, 3, 3)) + 0.1, draw.random((3, 3)) + 0.1
    sizes = np.array([5, 3, 1])
    got = marginals(scores, links, sizes)[0]
    for chain, size in enumerate(sizes):
        sums = np.zeros((size, 3))
        for labels in itertools.product(range(3), repeat=int(size)):
            weight = np.prod([scores[t, chain, k] for t, k in enumerate(labels)])
            weight *= np.prod([links[a, b] for a, b in zip(labels, labels[1:])])
            for t, k in enumerate(labels):
                sums[t, k] += weight
        np.testing.assert_allclose(got[:size, chain], sums / sums.sum(1, keepdims=True))


def test_held_out_documents_and_code_switching(spark, data_root):
    docs = spark.read.parquet(data_root + "/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    tested = docs.where(held_out & (F.length("text") > 40))
    right = tested.join(tag_documents(tested, model), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    by_lang = {r.lang: r.text for r in tested.where("length(text) > 400").collect()}
    mixed = " ".join(by_lang["en"].split()[:40] + by_lang["de"].split()[:40])
    chance, _ = WordScores(model).label([mixed])[0]
    names = np.array(model.names)[chance.argmax(1)]
    assert (names[:38] == "en").mean() > 0.9 and (names[42:] == "de").mean() > 0.9


def test_odd_rows(odd_docs, no_docs, documents):
    got = {r.doc_id: r for r in tag_documents(odd_docs, fit(documents)).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert (got[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= got[i].score <= 1
    unlabelled = fit(no_docs.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in tag_documents(odd_docs, unlabelled).collect()} == {"und"}
    assert tag_documents(no_docs, fit(documents)).count() == 0
