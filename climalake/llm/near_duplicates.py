"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of five-word shingles (see ``shingles``).  128 minima
of each set give 32 band keys of four minima, which propose candidates, and a
signature of four bits per minimum, packed in eight 64-bit numbers.  Equal
four-bit lanes, counted with bit operations and corrected for lanes that agree
by chance, estimate the similarity of a candidate pair; pairs far below the
threshold stop there, the rest are decided on their full shingle sets.

Candidates never come as all pairs of a group:

1. texts with equal shingle sets are one node, whatever their number;
2. in each band bucket every node meets the bucket's smallest node only;
3. where a bucket still spans several groups after that, its signatures are
   compared block by block inside tasks.  Members that come near one of another
   group get their texts, and the same blocks decide them on full sets; only
   links that join two groups come out.

So a link between two documents is missed only if they share none of 32 bands
(chance 5e-6 at similarity 0.75) or the estimate errs by over four deviations.

Null and empty texts, and texts of white space, have no shingles and are linked
with nothing.  Rows that repeat a document id are one vertex of the graph, and
every row is returned.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.batches import map_texts
from climalake.llm.shingles import mix, shingle_sets
from climalake.operators.proximity import connected_components
from climalake.workspace import new_folder

BANDS, ROWS, BITS = 32, 4, 4
MINIMA = BANDS * ROWS
LANES = 64 // BITS
BLOCK = 1024

_DRAW = np.random.Generator(np.random.PCG64(77))
_FLIP = _DRAW.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_TIMES = _DRAW.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_PROFILE = ("doc_id long, n_shingles long, set_key binary, bands array<long>, "
            "signature array<long>")


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest of a set's hashes under each of ``MINIMA`` orderings."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, ((short[at:at + 4096, None] ^ _FLIP) * _TIMES).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ``ROWS`` minima."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, ``LANES`` of them in each 64-bit number."""
    low = (mix(least.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).reshape(-1, LANES)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), 1).view(np.int64)


def profiles(docs: DataFrame) -> DataFrame:
    """Set size, set digest, band keys and packed signature of every document."""
    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1))
        least = [minima(s) if len(s) else None for s in sets]
        return pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                      for s in sets], pa.binary()),
            pa.array([None if m is None else band_keys(m) for m in least], pa.list_(pa.int64())),
            pa.array([None if m is None else packed(m) for m in least], pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "bands", "signature"])
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), profile, _PROFILE)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures, corrected for chance agreement."""
    ones = int("1" * LANES, 16)
    differing = F.lit(0)
    for part in range(MINIMA // LANES):
        x = F.col(a)[part].bitwiseXOR(F.col(b)[part])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(ones)))
    return 1 - differing / F.lit(MINIMA * (1 - 2.0 ** -BITS))


def _meeting_first(members: DataFrame, nodes: DataFrame, cut: float) -> DataFrame:
    """Pairs of each bucket's smallest node with its other nodes, above the cut."""
    buckets = (members.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("most"))
               .where("a < most").select("key", "a"))
    pairs = (members.join(buckets, "key").where("a < id")
             .select("a", F.col("id").alias("b")).distinct())
    side = nodes.select("id", "signature")
    return (pairs.join(side.toDF("a", "sa"), "a").join(side.toDF("b", "sb"), "b")
            .where(estimated_similarity("sa", "sb") >= cut).select("a", "b"))


def _mixed_blocks(members: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that span several groups, dealt into pairs of blocks.

    A bucket's members fall into blocks by id, and each pair of blocks is one
    ``unit`` of work, so a large bucket spreads over many tasks.
    """
    grouped = members.join(labels, "id")
    mixed = (grouped.groupBy("key")
             .agg(F.min("label").alias("lo"), F.max("label").alias("hi"),
                  F.count(F.lit(1)).alias("n"))
             .where("lo < hi")
             .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    return (grouped.join(mixed, "key")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .join(nodes.select("id", "signature", "bands", "n_shingles"), "id")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
                    .alias("unit"),
                    "key", (F.col("block") <= F.col("other")).alias("left"),
                    (F.col("block") >= F.col("other")).alias("right"),
                    "id", "label", "n_shingles", "signature", "bands"))


def _by_unit(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("unit").sortWithinPartitions("unit", "id")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole units from batches sorted by unit."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        unit = batch["unit"].to_numpy()
        last = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
        if last:
            yield batch.slice(0, last)
        rest = batch.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def _near_pairs(batch: pa.RecordBatch, cut: float, threshold: float) -> Iterator[tuple]:
    """For each row, the later rows of its unit and another group that come near it.

    A pair that shares several bands comes near in the first of them only.
    """
    wide = lambda name, n: np.asarray(batch[name].flatten()).reshape(-1, n)
    signature, bands = wide("signature", MINIMA // LANES).view(np.uint64), wide("bands", BANDS)
    unit, key, ids, labels, sizes = (batch[c].to_numpy() for c in (
        "unit", "key", "id", "label", "n_shingles"))
    left, right = (batch[c].to_numpy(zero_copy_only=False) for c in ("left", "right"))
    ends = np.searchsorted(unit, unit, side="right")
    ones = np.uint64(int("1" * LANES, 16))
    most = MINIMA * (1 - 2.0 ** -BITS) * (1 - cut)
    for row in range(len(unit)):
        others = slice(row + 1, ends[row])
        near = row + 1 + np.flatnonzero(
            (labels[others] != labels[row]) & (sizes[others] >= threshold * sizes[row])
            & (threshold * sizes[others] <= sizes[row])
            & (left[row] & right[others] | right[row] & left[others]))
        if not len(near):
            continue
        x = signature[near] ^ signature[row]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        near = near[np.bitwise_count(x & ones).sum(1) <= most]
        if len(near):
            shared = bands[near] == bands[row]
            near = near[bands[row][shared.argmax(1)] == key[row]]
        if len(near):
            yield row, near


def _links_across(blocks: DataFrame, texts: DataFrame, cut: float, threshold: float) -> DataFrame:
    """Links between groups inside mixed buckets, decided on full shingle sets."""
    def come_near(batches):
        for batch in _units(batches):
            keep = np.zeros(batch.num_rows, bool)
            for row, near in _near_pairs(batch, cut, threshold):
                keep[row] = True
                keep[near] = True
            yield batch.filter(pa.array(keep))

    def link(batches):
        for batch in _units(batches):
            sets = shingle_sets(batch["text"])
            ids, group = batch["id"].to_numpy(), batch["label"].to_numpy().copy()
            found = []
            for row, near in _near_pairs(batch, cut, threshold):
                near = near[group[near] != group[row]]
                if not len(near):
                    continue
                sizes = np.array([len(sets[other]) for other in near])
                joined = np.concatenate([sets[other] for other in near])
                at = np.minimum(np.searchsorted(sets[row], joined), len(sets[row]) - 1)
                both = np.add.reduceat((sets[row][at] == joined).astype(np.int64),
                                       np.cumsum(sizes) - sizes)
                alike = reaches(both, len(sets[row]), sizes, threshold)
                for other in near[alike]:
                    if group[other] != group[row]:
                        found.append((ids[row], ids[other]))
                        group[group == group[other]] = group[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)],
                names=["a", "b"])

    near = _by_unit(blocks).mapInArrow(come_near, blocks.schema)
    return _by_unit(near.join(texts, "id")).mapInArrow(link, "a long, b long").distinct()


def reaches(both, one, other, threshold: float):
    """Whether sets of sizes ``one`` and ``other`` with ``both`` in common are similar enough."""
    return 100 * both >= round(threshold * 100) * (one + other - both)


def confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those pairs whose full shingle sets reach ``threshold`` (intersection over union)."""
    def decide(batches):
        known = (None, None)
        for batch in batches:
            keep = []
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for a, one, other in zip(part["a"].to_pylist(), part["ta"], shingle_sets(part["tb"])):
                    if known[0] != a:
                        known = (a, shingle_sets(pa.array([one.as_py()], pa.string()))[0])
                    both = len(np.intersect1d(known[1], other, assume_unique=True))
                    keep.append(reaches(both, len(known[1]), len(other), threshold))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.toDF("b", "tb"), "b").join(texts.toDF("a", "ta"), "a")
            .select("a", "b", "ta", "tb").mapInArrow(decide, "a long, b long"))


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Group documents linked, directly or in a chain, by shingle similarity.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id,
    n_shingles, component_id (smallest doc_id of the group) and kept (true for
    that document).
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet("{0}/{1}".format(folder, name))
        return spark.read.parquet("{0}/{1}".format(folder, name))

    deviation = (threshold * (1 - threshold) / MINIMA) ** 0.5
    cut = threshold - 4.5 * deviation
    profile = stored(profiles(docs), "profiles")
    sets = (profile.where("set_key is not null").groupBy("set_key")
            .agg(F.min("doc_id").alias("id")))
    nodes = profile.join(sets, (profile.doc_id == sets.id) & (profile.set_key == sets.set_key),
                         "left_semi").withColumnRenamed("doc_id", "id")
    members = nodes.select("id", F.explode("bands").alias("key"))
    shared = members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("key"), "key").select("key", "id")
    shared = stored(shared, "members")
    involved = shared.select("id").distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("id"), "text")
                   .join(involved, "id", "left_semi"), "texts")

    first = stored(confirmed(_meeting_first(shared, nodes, cut), texts, threshold), "links")
    labels = connected_components(involved, first)
    second = stored(_links_across(_mixed_blocks(shared, nodes, labels), texts, cut, threshold),
                    "links-across")
    if not second.isEmpty():
        joined = labels.withColumnRenamed("id", "a").join(second, "a").select(
            F.col("label").alias("a"), "b")
        joined = joined.join(labels.toDF("b", "other"), "b").select("a", F.col("other").alias("b"))
        merged = connected_components(labels.select(F.col("label").alias("id")).distinct(),
                                      joined.distinct())
        labels = labels.join(merged.toDF("label", "least"), "label").select(
            "id", F.col("least").alias("label"))

    groups = sets.join(labels, "id", "left").select(
        "set_key", F.coalesce("label", "id").alias("component_id"))
    return (profile.join(groups, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
