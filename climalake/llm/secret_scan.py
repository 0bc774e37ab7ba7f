"""Secrets in texts: known forms, and random strings by character statistics.

Three patterns find credentials of known form.  Keys without such a form look
unlike anything people write, which two Markov models of character pairs
measure: one of secrets, one of ordinary identifiers.  A long run of key
characters that is far likelier under the first is reported too.  UUIDs and encoded
domain names look random but name things in the open, so their form exempts them.

Both models start from the samples in ``key_samples``: random keys of every usual
alphabet, and identifiers with numbers.  Labelled strings add what is particular
to a corpus; ``labelled_strings`` takes them from it: values that the patterns
find, against long words.  Pairs are counted where the data lie, and only the
table of counts reaches the driver.  The counts enter as frequencies with a fixed
share, so the size of a corpus does not change what is taken for a secret.

A null text is an empty one and has no secrets.  Repeated rows are each
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.llm.batches import map_texts, slices
from climalake.llm.key_samples import pair_chances
from climalake.llm.worker_memory import make_room

KINDS = ("assign", "access", "hex", "random")
MIN_LENGTH = 16
MIN_LOG_RATIO = 14.0
CORPUS_SHARE = 0.25

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEYLIKE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_LENGTH)
_PUBLIC = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|xn--[A-Za-z0-9-]+")
_WORD = re.compile(r"[A-Za-z_]{10,}")
_NAMES = ("password", "passwd", "secret", "token", "api")


class Span(NamedTuple):
    """Half-open range of code points."""
    start: int
    order: int
    end: int
    value: tuple[int, int]


def known_secrets(text: str) -> list[Span]:
    """Matches of the three patterns, sorted by start and kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [Span(m.start(), 0, m.end(), m.span(2)) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= 6]
    for order, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [Span(m.start(), order, m.end(), m.span()) for m in pattern.finditer(text)]
    return sorted(found)


class PairModel:
    """Log-likelihood ratio of character pairs, secrets against identifiers."""

    def __init__(self, counts: np.ndarray):
        chance, seen = pair_chances(), counts.sum(2, keepdims=True)
        learned = np.where(seen > 0, counts / np.maximum(seen, 1), chance)
        chance = (1 - CORPUS_SHARE) * chance + CORPUS_SHARE * learned
        self.ratio = np.log(chance[1]) - np.log(chance[0])

    def score(self, value: str) -> float:
        """Sum over the pairs of ``value``, an ASCII string."""
        codes = np.frombuffer(value.encode(), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].sum())

    def random_strings(self, text: str, known: list[Span]) -> list[Span]:
        """Key-like runs outside known secrets that the model takes for random."""
        out = []
        starts, reach = [s.start for s in known], [*accumulate((s.end for s in known), max)]
        for m in _KEYLIKE.finditer(text):
            value = m[0]
            before = bisect_left(starts, m.end())
            if value.isalpha() or value.isdigit() or (before and reach[before - 1] > m.start()):
                continue
            if _PUBLIC.fullmatch(value):
                continue
            if self.score(value) >= MIN_LOG_RATIO and re.search("[0-9]", value) \
                    and re.search("[A-Za-z]", value):
                out.append(Span(m.start(), 3, m.end(), m.span()))
        return out


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Columns value and secret: known secrets and long words of a corpus."""
    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        secrets, words = [], set()
        for text in batch["text"].to_pylist():
            secrets += [text[slice(*s.value)] for s in known_secrets(text)]
            words.update(_WORD.findall(text))
        return pa.RecordBatch.from_arrays(
            [pa.array([*secrets, *words], pa.string()),
             pa.array([True] * len(secrets) + [False] * len(words), pa.bool_())],
            names=["value", "secret"])
    return map_texts(docs.select("text"), collect, "value string, secret boolean")


def train(samples: DataFrame) -> PairModel:
    """Adapt the models to labelled ASCII strings (value, secret)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * 128 * 128, np.int64)
        for batch in batches:
            for value, secret in zip(batch["value"].to_pylist(), batch["secret"].to_pylist()):
                codes = np.frombuffer(value.encode("ascii", "ignore"), np.uint8).astype(np.int64)
                np.add.at(counts, secret * 16384 + codes[:-1] * 128 + codes[1:], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])],
                                         names=["pair", "n"])
    labelled = samples.where("value is not null and secret is not null").select("value", "secret")
    rows = labelled.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
    counts = np.zeros(2 * 128 * 128)
    for pair, n in rows:
        counts[pair] = n
    return PairModel(counts.reshape(2, 128, 128))


def find_secrets(docs: DataFrame, model: PairModel) -> DataFrame:
    """One row per document: doc_id and spans (array of kind, start, end, in order)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for text in batch["text"].to_pylist():
            known = known_secrets(text)
            spans.append([{"kind": KINDS[s.order], "start": s.start, "end": s.end}
                          for s in sorted(known + model.random_strings(text, known))])
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)],
                                          names=["doc_id", "spans"])
    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), scan,
                     "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(docs: DataFrame, model: PairModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; nulls stay null."""
    at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        known = known_secrets(text)
        out, done = [], 0
        for span in sorted(known + model.random_strings(text, known)):
            if span.end > done:
                out += [text[done:span.start], mark] if span.start >= done else []
                done = span.end
        return "".join([*out, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(__name__)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = pa.array([clean(t) for t in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, batch.schema.field(at), texts)
    return docs.mapInArrow(run, docs.schema)
