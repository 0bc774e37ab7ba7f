import random

import numpy as np
import pytest

from climalake.llm.piecewise_hashes import (CHUNKS, SYMBOLS, edit_distances, fingerprint,
                                            fingerprint_bytes, likeness)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distances_equal_the_table_method():
    draw = random.Random(3)
    pairs = [("", ""), ("", "ABC"), ("A" * 64, "B" * 64), ("A" * 64, "A" * 63)]
    for _ in range(300):
        letters = SYMBOLS[:draw.choice([2, 5, 64])]
        a = "".join(draw.choices(letters, k=draw.randint(0, 64)))
        b = list(a)
        for _ in range(draw.randint(0, 20)):
            b[draw.randint(0, len(b)):draw.randint(0, len(b))] = draw.choices(letters, k=2)
        pairs.append((a, "".join(b)[:64]))
    got = edit_distances(*map(list, zip(*pairs)))
    assert got.tolist() == [distance(a, b) for a, b in pairs]


@pytest.mark.parametrize("size", [1, 6, 7, 63, 64, 65, 1000, 50_000, 3_000_000])
def test_fingerprint_has_bounded_length_and_survives_an_edit(size):
    data = np.random.Generator(np.random.PCG64(size)).integers(32, 127, size, dtype=np.uint8)
    level, one, two = fingerprint_bytes(data).split(":")
    assert 1 <= len(one) <= CHUNKS and len(two) <= len(one)
    if size >= 1000:
        changed = data.copy()
        changed[size // 2] ^= 1
        _, other, _ = fingerprint_bytes(changed).split(":")
        assert distance(one, other) <= 3


def test_repetitive_texts_stay_bounded():
    for text in (b"a" * 100_000, b"ab " * 70_000):
        assert len(fingerprint_bytes(np.frombuffer(text, np.uint8)).split(":")[1]) <= CHUNKS


def test_likeness_of_documents(documents, odd_docs):
    rows = documents.unionByName(odd_docs.select("doc_id", "text"), allowMissingColumns=True)
    prints = rows.select("text", fingerprint("text").alias("f"))
    same = prints.select(likeness("f", "f").alias("x")).distinct().collect()
    assert [r.x for r in same] == [1.0]
    texts = {}
    for r in prints.collect():
        assert texts.setdefault(r.text or "", r.f) == r.f
    other = prints.limit(1).selectExpr("f", "'0::' e", "cast(null as string) n")
    assert other.select(likeness("f", "e"), likeness("f", "n")).first()[:] == (0.0, None)
