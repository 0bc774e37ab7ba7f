import re

import pyarrow as pa

from climalake.llm import near_duplicates
from climalake.llm.shingles import shingle_sets


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def groups_by_brute_force(rows):
    sets = {r.doc_id: shingles(r.text) for r in rows}
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                one, other = sorted((root(a), root(b)))
                least[other] = one
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(docs):
    return {r.doc_id: tuple(r[1:]) for r in near_duplicates.near_duplicates(docs).collect()}


def test_groups_equal_brute_force(documents):
    assert result(documents) == groups_by_brute_force(documents.collect())


def test_odd_rows(odd_docs, no_docs):
    assert result(odd_docs) == groups_by_brute_force(odd_docs.collect())
    assert result(no_docs) == {}


def test_chain_of_edits_is_one_group_although_its_ends_differ(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    words = ["w{0}".format(i) for i in range(120)]
    texts = []
    for step in range(60):
        words[(step * 7) % 120] = "new{0}".format(step)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert result(docs) == groups_by_brute_force(docs.collect())


def test_shingle_counts_of_odd_texts():
    texts = [None, "", "A  b\tc", "a b c d e f a b c d e f", "  x", "Ä ä A a"]
    sets = shingle_sets(pa.array(texts, pa.string()).fill_null(""))
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]
