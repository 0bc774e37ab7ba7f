from collections import Counter

from climalake.llm import decontamination
from climalake.llm.decontamination import find_leaks


def grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def leaks_by_brute_force(docs, items, threshold=0.75):
    out = {}
    for doc in docs:
        words = (doc.text or "").lower().split()
        known = grams(words)
        for item in items:
            own = (item.text or "").lower().split()
            if len(own) < 5 or not known.keys() & grams(own).keys():
                continue
            for i in range(max(1, len(words) - len(own) + 1)):
                part = grams(words[i:i + len(own)])
                alike = (part & grams(own)).total() / (part | grams(own)).total()
                if alike >= threshold and alike > out.get((doc.doc_id, item.item_id), 0):
                    out[doc.doc_id, item.item_id] = alike
    return out


def found(docs, benchmark):
    return {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, benchmark).collect()}


def test_leaks_equal_brute_force(spark, data_root, documents):
    benchmark = spark.read.parquet(data_root + "/sf0.001/benchmark.parquet")
    expected = leaks_by_brute_force(documents.collect(), benchmark.collect())
    assert expected and found(documents, benchmark) == expected


def test_edited_passages_and_odd_rows(spark, odd_docs, no_docs):
    words = ["w{0}".format(i) for i in range(40)]
    changed = [*words[:20], "other", *words[20:]]
    broken = [w if i % 4 else "x" for i, w in enumerate(words)]
    texts = [(100, " ".join(["start"] * 50 + changed + ["end"] * 9)), (101, " ".join(broken)),
             (102, " ".join(words[:36])), (103, " ".join(["a"] + words + ["b"] + words))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    items = [(1, " ".join(words)), (2, None), (3, "one two three"), (4, "A b c d e"), (1, " ".join(words))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(docs, benchmark) == leaks_by_brute_force(docs.collect(), benchmark.collect())
    assert found(no_docs, benchmark) == {} == found(docs, benchmark.where("item_id < 0"))


def test_a_large_benchmark_is_searched_for_in_bounded_blocks(spark, monkeypatch):
    texts = [" ".join("w{0}x{1}".format(i, j) for j in range(20 + 200 * (i % 5 == 0))) for i in range(30)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").repartition(7)
    docs = spark.createDataFrame([(i, "a b " + t + " c") for i, t in enumerate(texts)], "doc_id long, text string")
    sizes, blocks = [], decontamination._item_blocks

    def watched(benchmark):
        for index in blocks(benchmark):
            sizes.append(sum(80_000 + 400 * len(s) for s in index.items))
            yield index
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 800_000)
    monkeypatch.setattr(decontamination, "_item_blocks", watched)
    assert found(docs, items) == {(i, i): 1.0 for i in range(30)}
    assert len(sizes) > 3 and max(sizes) <= 800_000
