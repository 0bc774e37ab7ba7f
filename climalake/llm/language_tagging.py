"""Language of documents from word labels of a linear-chain random field.

Text switches language between sentences and within them, so words are labelled
first.  A word is described by its first and last two and three letters, its
letter trigrams and itself (the learned lexicon); a label also depends on the
label beside it.  Forward-backward gives each word a probability per language,
and the document's language is the one with the largest mean.

Long texts are labelled in stretches of ``STRETCH`` words, so memory and time
follow the number of words and no word is left out.  Words without a letter take
their label from their neighbours and do not count for the document.

``fit`` learns from a bounded sample of labelled documents.  It stitches short
runs of words of different documents together, so that the transition weights
see changes of language.

A text that is null or has no letter is ``und`` with score 0, as is every text if
nothing was labelled.  Of equally probable languages the first by name is taken.
Repeated rows are each returned; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from climalake.llm.batches import slices
from climalake.llm.worker_memory import remembered

FEATURES = 1 << 17
STRETCH = 128
WORD_LIMIT = 500_000


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word's letters; none if it has no letter."""
    letters = "".join(filter(str.isalpha, word.decode().lower()))
    if not letters:
        return []
    framed = "^" + letters + "$"
    parts = [framed, "p" + letters[:2], "p" + letters[:3], "s" + letters[-2:], "s" + letters[-3:],
             *(framed[i:i + 3] for i in range(len(framed) - 2))]
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


def marginals(scores: np.ndarray, links: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward-backward over many chains at once.

    ``scores`` is (place, chain, label), ``links`` (label, next label), both as
    factors; places from ``sizes`` on are padding.  Returns the probability of
    each label, and the forward and backward factors it is made of.
    """
    places = len(scores)
    ahead, back = np.empty_like(scores), np.ones_like(scores)
    now = scores[0] / scores[0].sum(1, keepdims=True)
    ahead[0] = now
    for at in range(1, places):
        now = (now @ links) * scores[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    for at in range(places - 2, -1, -1):
        now = (scores[at + 1] * back[at + 1]) @ links.T
        now /= now.sum(1, keepdims=True)
        back[at] = np.where((at + 1 < sizes)[:, None], now, 1.0)
    both = ahead * back
    return both / both.sum(2, keepdims=True), ahead, back


def _factors(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(-1, keepdims=True))


@dataclass
class LanguageModel:
    """Weights (feature, label) and links (label, next label) for named languages."""
    names: list[str]
    weights: np.ndarray
    links: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class WordScores:
    """Scores of words under a model, remembered for up to ``WORD_LIMIT`` words."""

    def __init__(self, model: LanguageModel):
        self.names, self.weights, self.links = model.names, model.weights, model.links
        self._places: dict[bytes, int] = {}
        self._scores = np.zeros((0, len(self.names)), np.float32)
        self._lettered = np.zeros(0, bool)

    def _score_words(self, split: list[list[bytes]]) -> None:
        """Score the words that are new to this process."""
        if len(self._places) > WORD_LIMIT:
            self._places, self._scores, self._lettered = {}, self._scores[:0], self._lettered[:0]
        new = list(set().union(*split).difference(self._places))
        features = [word_features(w) for w in new]
        sizes = np.array([len(f) for f in features], np.int64)
        owner = np.repeat(np.arange(len(new)), sizes)
        flat = np.array([i for f in features for i in f], np.int64)
        scores = np.stack([np.bincount(owner, self.weights[flat, k], len(new))
                           for k in range(len(self.names))], 1)
        self._places.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
        self._scores = np.concatenate([self._scores, scores.astype(np.float32)])
        self._lettered = np.concatenate([self._lettered, sizes > 0])

    def label(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the probability of each language per word, and which words have letters."""
        split = [t.encode().split() for t in texts]
        self._score_words(split)
        find = self._places.__getitem__
        counts = np.array([len(words) for words in split], np.int64)
        places = np.fromiter((find(w) for words in split for w in words), np.int64, counts.sum())
        begins = np.cumsum(counts) - counts
        starts = np.concatenate([np.zeros(0, np.int64), *(
            np.arange(b, b + n, STRETCH) for b, n in zip(begins, counts))])
        ends = np.repeat(begins + counts, -(-counts // STRETCH))
        sizes = np.minimum(ends - starts, STRETCH)
        out = np.zeros((len(places), len(self.names)))
        if len(places):
            inside = np.arange(STRETCH)[:, None] < sizes
            at = np.minimum(starts + np.arange(STRETCH)[:, None], len(places) - 1)
            scores = np.where(inside[..., None], self._scores[places[at]], 0)
            chance = marginals(_factors(scores), np.exp(self.links), sizes)[0]
            out[at[inside]] = chance[inside]
        lettered = self._lettered[places]
        return [(out[b:b + n], lettered[b:b + n]) for b, n in zip(begins, counts)]


def sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` documents (doc_id, text, lang) of each language, by hash of the id.

    A language's size tells below which hash about twice the wanted number lie,
    so that only those are sorted, however many documents the language has.  Rows
    that repeat an id count once, with their least text.
    """
    known = labelled.where("lang is not null").select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    share = 2.0 * (per_language + 50) / F.col("size")
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    # The model has a column of weights for each language, so there are few.
    chosen = (known.join(F.broadcast(sizes), "lang").where(F.col("place") / 2.0 ** 63 <= 2 * share - 1)
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language))
    return (labelled.select("doc_id", "text", "lang")
            .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
            .where("lang is not null")
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("doc_id", "text", "lang"))


def fit(labelled: DataFrame, per_language: int = 300, rounds: int = 3,
        longest: int = 50_000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), of which a bounded sample is read.

    The sample has no texts of over ``longest`` characters, so it fits any machine.
    """
    short = labelled.where(F.length("text") <= longest)
    rows = sorted(sample(short, per_language).collect())
    names = sorted({r.lang for r in rows})
    model = LanguageModel(names, np.zeros((FEATURES, len(names))), np.zeros((len(names),) * 2))
    chance = np.random.Generator(np.random.PCG64(1))
    runs = []
    for row in rows:
        words = row.text.encode().split()
        cuts = np.cumsum(chance.integers(4, 25, len(words) // 4 + 1))
        cuts = [0, *cuts[cuts < len(words)], len(words)]
        runs += [(names.index(row.lang), words[a:b]) for a, b in zip(cuts[:-1], cuts[1:]) if a < b]
    chance.shuffle(runs)
    known: dict[bytes, list[int]] = {}
    words = [(label, known.setdefault(w, word_features(w)) if w not in known else known[w])
             for label, run in runs for w in run]
    length, many = 64, 64
    chains = len(words) // length
    if len(names) < 2 or not chains:
        return model
    labels = np.array([w[0] for w in words[:chains * length]]).reshape(chains, length)
    sizes = np.array([len(w[1]) for w in words[:chains * length]])
    flat = np.array([i for w in words[:chains * length] for i in w[1]], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    squares, link_squares = np.full(model.weights.shape, 1e-6), np.full(model.links.shape, 1e-6)
    for _ in range(rounds):
        for first in range(0, chains, many):
            last = min(chains, first + many)
            span = slice(begins[first * length], begins[last * length])
            used, n = flat[span], (last - first) * length
            owner = np.repeat(np.arange(n), sizes[first * length:last * length])
            scores = np.stack([np.bincount(owner, model.weights[used, k], n)
                               for k in range(len(names))], 1)
            factors = _factors(scores.reshape(last - first, length, -1).transpose(1, 0, 2))
            links = np.exp(model.links)
            likely, ahead, back = marginals(factors, links, np.full(last - first, length))
            truth = np.eye(len(names))[labels[first:last].T]
            wrong = (truth - likely).transpose(1, 0, 2).reshape(n, -1)
            rows_used, which = np.unique(used, return_inverse=True)
            step = np.stack([np.bincount(which, wrong[owner, k], len(rows_used))
                             for k in range(len(names))], 1)
            squares[rows_used] += step ** 2
            model.weights[rows_used] += 0.1 * step / np.sqrt(squares[rows_used])
            pairs = ahead[:-1, :, :, None] * links * (factors * back)[1:, :, None, :]
            pairs /= pairs.sum((2, 3), keepdims=True)
            step = np.einsum("tsa,tsb->ab", truth[:-1], truth[1:]) - pairs.sum((0, 1))
            link_squares += step ** 2
            model.links += 0.1 * step / np.sqrt(link_squares)
    model.weights = model.weights.astype(np.float32)
    return model


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns lang_pred, score (mean word probability) and switches.

    ``switches`` counts the places where the likeliest language changes from one
    lettered word to the next.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*model.names, "und"]
    docs = docs.drop("lang_pred", "score", "switches")
    columns = docs.columns

    def tag(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, scores, switches = [], [], []
        texts = batch["text"].fill_null("").to_pylist()
        words = remembered(__name__, shared.value.key, lambda: WordScores(shared.value))
        for chance, lettered in words.label(texts) if words.names else [(None, [])] * len(texts):
            own = chance[lettered] if np.any(lettered) else np.zeros((0, 1))
            means = own.mean(0) if len(own) else np.zeros(1)
            best = int(means.argmax()) if len(own) else -1
            langs.append(names[best])
            scores.append(min(1.0, float(means[max(best, 0)])))
            switches.append(int(np.count_nonzero(np.diff(own.argmax(1)))))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(switches, pa.int64())], names=[*columns, "lang_pred", "score", "switches"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(tag, slices(batch, "text"))
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("switches", LongType())])
    return docs.mapInArrow(run, schema)


def tag_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns doc_id, lang_pred, score and switches of :func:`with_languages`."""
    return with_languages(docs.selectExpr("cast(doc_id as long) doc_id", "text"), model).drop("text")
