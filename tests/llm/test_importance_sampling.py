"""Checksums and draws against plain computations word by word."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from climalake.llm import importance_sampling
from climalake.llm.position_crc import BLOCK, span_crcs

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % importance_sampling.BUCKETS
            for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def test_checksums_of_overlapping_spans_of_any_length():
    draw = np.random.default_rng(2)
    data = draw.integers(0, 256, 20_000, dtype=np.uint8)
    lengths = np.array([1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK, 5 * BLOCK + 7, 19_000,
                        *draw.integers(1, 400, 300)])
    starts = draw.integers(0, len(data) - lengths + 1)
    assert span_crcs(data, starts, lengths).tolist() == [
        zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert span_crcs(data, starts[:0], lengths[:0]).tolist() == []


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_computation(spark, odd_docs, documents, scratch, longest, monkeypatch):
    monkeypatch.setattr(importance_sampling, "_SPAN_BYTES", 500)
    docs = documents.unionByName(odd_docs.selectExpr("doc_id + 1000000 doc_id", "text"),
                                 allowMissingColumns=True)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    target = spark.createDataFrame([("word same here",), (None,), ("ΣΑΣ words",)], "text string")
    drawn = importance_sampling.draw(docs, target, scratch + "/weighed", 20, 7, 5, longest)

    rows = [(r.doc_id, *plain_features(r.text, longest)) for r in docs.collect()]
    ours = Counter(b for r in rows for b in r[1])
    theirs = Counter(b for r in target.collect() for b in plain_features(r.text, longest)[0])
    size, target_size = (sum(c.values()) + importance_sampling.BUCKETS for c in (ours, theirs))
    expected = []
    for doc_id, found, words in rows:
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * size / ((ours[b] + 1) * target_size)))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        drawn_number = int(hashlib.sha256("7:{0}".format(doc_id).encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn_number + 0.5) / 2 ** 32)))
        expected.append([doc_id, words, len(found), weight, weight + noise, None])
    eligible = sorted((r for r in expected if r[1] >= 5), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(eligible[:20 * len(eligible) // 100], 1):
        row[5] = place
    order = lambda r: (r[0], r[5] or 0)
    assert sorted(map(list, drawn.collect()), key=order) == sorted(expected, key=order)


def test_nothing_to_draw_from(spark, no_docs, odd_docs, scratch):
    target = odd_docs.select("text")
    assert importance_sampling.draw(no_docs, target, scratch + "/a", 10, 1).collect() == []
    nameless = odd_docs.selectExpr("cast(null as long) doc_id", "text")
    drawn = importance_sampling.draw(nameless, no_docs, scratch + "/b", 100, 1).collect()
    assert len(drawn) == odd_docs.count() and all(r["rank"] is None for r in drawn)
