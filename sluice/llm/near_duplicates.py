"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in at most three of their 64 bits differ in at
most one bit within the upper or the lower half.  Each half therefore has its
own vantage-point tree: a node splits fingerprints by the Hamming distance of
their half to a vantage point, and the triangle inequality tells which side
can hold a neighbour within one bit.  A leaf is a shard: it is home to its
own fingerprints and is visited by those just across its boundaries, so every
pair within the limit meets in some leaf, where the full distance decides.
Leaves split further by the same rule while they are searched.

The tree's nodes come from a sample; they only decide how evenly the work is
dealt out, never which pairs are found.  From half a billion fingerprints on
the sample takes one in 8,192 (a megabyte for each billion), so that leaves
multiply with the corpus instead of filling up.  Equal fingerprints are one
point, and a leaf returns a link per point to its cluster rather than all
pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import DOCUMENTS, read
from sluice.operators.graph_iterative import component_stars
from sluice.operators.joins import join_counted
from sluice.session import written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))

LEAF_POINTS = 1 << 11
SAMPLE_POINTS = 1 << 16
POINTS_PER_SAMPLE = 1 << 13
TASK_POINTS = 1 << 17
PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the
    hashes of the text's word shingles, repeats included.  Words are
    separated by ASCII white space and A-Z count as lower case; fewer words
    than a shingle are one shingle, and no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = min(shingle_words, len(words)) - 1
    spans = zip((ends - sizes)[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[lo:lo + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed BIGINT."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


@dataclass
class Node:
    """Points within ``radius`` of the vantage point lie inside, others outside."""
    vantage: np.uint64
    radius: int
    inside: Node | int
    outside: Node | int


def _split(points: np.ndarray, half: np.uint64) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide the points well, or None where
    most of them would be needed on both sides."""
    best = None
    for vantage in points[:: max(len(points) // 8, 1)][:8]:
        counts = np.bincount(np.bitwise_count((points ^ vantage) & half), minlength=34)
        within = np.cumsum(counts)
        # Points that visit either side: all of that side and one step beyond.
        inner, outer = within[1:], len(points) - np.append(0, within[:-2])
        cost = within[:-1] * inner + (len(points) - within[:-1]) * outer
        radius = int(np.argmin(cost))
        if best is None or cost[radius] < best[0]:
            best = cost[radius], vantage, radius
    return best[1:] if best and best[0] < 0.9 * len(points) ** 2 else None


def build_tree(sample: np.ndarray, half: np.uint64, leaf: int, first: int = 0) -> tuple[Node | int, int]:
    """A tree whose leaves, numbered from ``first``, hold about ``leaf``
    sample points, and the next free number."""
    split = _split(sample, half) if len(sample) > leaf else None
    if split is None:
        return first, first + 1
    near = np.bitwise_count((sample ^ split[0]) & half) <= split[1]
    inside, first = build_tree(sample[near], half, leaf, first)
    outside, first = build_tree(sample[~near], half, leaf, first)
    return Node(*split, inside, outside), first


def route(node: Node | int, half: np.uint64, points: np.ndarray, rows: np.ndarray, home: np.ndarray,
          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(leaf, rows, home) for all leaves that can hold a neighbour of a point."""
    if isinstance(node, int):
        yield node, rows, home
        return
    distance = np.bitwise_count((points[rows] ^ node.vantage) & half).astype(np.int64)
    for side, near, own in ((node.inside, distance <= node.radius + 1, distance <= node.radius),
                            (node.outside, distance >= node.radius, distance > node.radius)):
        if near.any():
            yield from route(side, half, points, rows[near], (home & own)[near])


def _union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked points the same label, the smallest of their cluster."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def cluster(points: np.ndarray, home: np.ndarray, half: np.uint64, max_bits: int = MAX_BITS) -> np.ndarray:
    """Per point, the index of a point of its cluster; all links between a
    home point and any other count."""
    label = np.arange(len(points))
    waiting = [(np.flatnonzero(home), np.arange(len(points)))]
    while waiting:
        own, near = waiting.pop()
        split = _split(points[own], half) if len(own) > LEAF_POINTS else None
        if split is not None:
            d_own = np.bitwise_count((points[own] ^ split[0]) & half)
            d_near = np.bitwise_count((points[near] ^ split[0]) & half)
            waiting += [(own[d_own <= split[1]], near[d_near <= split[1] + 1]),
                        (own[d_own > split[1]], near[d_near >= split[1]])]
            continue
        step = max(PAIRS_AT_ONCE // max(len(near), 1), 1)
        for lo in range(0, len(own), step):
            part = own[lo:lo + step]
            a, b = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[near]) <= max_bits)
            _union(label, part[a], near[b])
    return label


def _links(points: DataFrame, n_points: int, leaf_points: int, task_points: int) -> DataFrame:
    """Links (u, v) that join the fingerprints of each cluster."""
    sample_points = max(SAMPLE_POINTS, n_points // POINTS_PER_SAMPLE)
    share = min(1.0, sample_points / max(n_points, 1))
    picked = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = np.array([r[0] for r in points.where(picked).limit(2 * sample_points).collect()],
                      dtype=np.int64).view(np.uint64)
    leaf = max(int(leaf_points * share), 8)
    lower, upper_from = build_tree(sample, HALVES[0], leaf)
    upper, _ = build_tree(sample, HALVES[1], leaf, upper_from)
    trees = points.sparkSession.sparkContext.broadcast((lower, upper))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for tree, half in zip(trees.value, HALVES):
                for leaf, rows, home in route(tree, half, own, np.arange(len(own)), np.ones(len(own), bool)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), leaf, np.int32)), pa.array(own[rows].view(np.int64)),
                         pa.array(home)], names=["leaf", "fingerprint", "home"])

    dealt = written(points.mapInArrow(shards, "leaf int, fingerprint bigint, home boolean"), "leaves")
    # A crowded leaf is searched by several tasks: each takes some of its home
    # points and all of its visitors.
    sizes = dealt.groupBy("leaf").agg(F.count_if("home").alias("n")).where(F.col("n") > task_points)
    parts = F.coalesce(F.ceil(F.col("n") / task_points), F.lit(1)).cast("int")
    own_part = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = (dealt.join(F.broadcast(sizes), "leaf", "left")
             .select("leaf", "fingerprint", "home", own_part.alias("own"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("leaf", "part", "fingerprint", (F.col("home") & (F.col("own") == F.col("part"))).alias("home")))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        half = HALVES[int(key[0].as_py() >= upper_from)]
        label = cluster(own, table.column("home").to_numpy(), half)
        linked = label != np.arange(len(own))
        return pa.table({"u": own[linked].view(np.int64), "v": own[label[linked]].view(np.int64)})

    return dealt.groupBy("leaf", "part").applyInArrow(search, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, leaf_points: int = LEAF_POINTS,
                    task_points: int = TASK_POINTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``fingerprint`` in hexadecimal and
    ``component_id``, the smallest ``doc_id`` reachable over links between
    fingerprints at most three bits apart.

    A NULL or empty text has fingerprint 0 and is linked like any other.  Rows
    without a ``doc_id`` are linked too but cannot name a component; one that
    has no id at all gets NULL.  Repeated rows are returned as often as they
    occur, and columns other than ``doc_id`` and ``text`` are not read."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    points = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")),
                     "points")
    stars = component_stars(_links(points.select("fingerprint"), points.count(), leaf_points, task_points))
    centre = F.coalesce("component", "fingerprint")
    linked = written(points.join(stars, points.fingerprint == stars.vertex, "left")
                     .select("fingerprint", "first", "n", centre.alias("centre")), "linked")
    named = linked.groupBy("centre").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("n_points"))
    groups = (join_counted(linked.select("fingerprint", "n", "centre"), named, ["centre"], "n_points")
              .select("fingerprint", "n", "component_id"))
    return join_counted(prints, groups, ["fingerprint"], "n").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents that name their component of near-duplicates, one of
    each.  Rows that repeat a ``doc_id`` are reduced to one; rows without an
    id cannot name a component and stay."""
    docs = docs.select(*DOCUMENTS)
    names = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(names, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(*DOCUMENTS)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents of a data folder."""
    return near_duplicates(read(spark, root, "documents"))
