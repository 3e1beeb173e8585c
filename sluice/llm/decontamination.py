"""Finding benchmark passages in a training corpus through a positional index.

The index is a Parquet table of self-contained segments, each covering some
hundred thousand words of whole documents: its terms, and for each term the
ascending positions where it occurs.  A passage is searched in a segment by
taking the position list of its rarest term, shifting it to the start of the
passage, and intersecting it with the shifted lists of the next rarer terms;
most passages end at once, at a term that the segment lacks.  Benchmarks are
sent to the segments in blocks of bounded size, so no document is moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import DOCUMENTS, read
from sluice.session import temporary, written

# Words are runs of digits, letters a-z and characters beyond ASCII, after
# lower-casing A-Z; every other byte becomes a space.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isdigit() or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
                   for c in range(256))
WINDOW_WORDS = 10
SEGMENT_WORDS = 1 << 18
BLOCK_BYTES = 1 << 25

INDEX_SCHEMA = ("shard int, segment int, doc_ids array<bigint>, doc_words array<bigint>, "
                "terms binary, list_ends binary, positions binary")
MATCH_SCHEMA = "shard int, segment int, row int, doc_id bigint, item_id bigint, start int, end int"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def postings(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The postings of every word of ``text``; a NULL text has none.
    Documents are never split between segments."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment = TaskContext.get().partitionId(), 0
        doc_ids, sizes, found = [], [], []

        def row() -> pa.RecordBatch:
            terms = {term: k for k, term in enumerate(dict.fromkeys(found))}
            ids = np.fromiter(map(terms.__getitem__, found), np.int32, len(found))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_words": pa.array([sizes], pa.list_(pa.int64())),
                "terms": pa.array([b" ".join(terms)], pa.binary()),
                "list_ends": pa.array([np.cumsum(np.bincount(ids)).astype("<i4").tobytes()], pa.binary()),
                "positions": pa.array([np.argsort(ids, kind="stable").astype("<i4").tobytes()], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = words(text.as_py())
                doc_ids.append(doc_id)
                sizes.append(len(own))
                found += own
                if len(found) >= segment_words:
                    yield row()
                    segment += 1
                    doc_ids, sizes, found = [], [], []
        if doc_ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(segments, INDEX_SCHEMA)


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Store the postings of ``docs``, for any number of searches."""
    return written(postings(docs, segment_words), "postings")


def query_windows(items: list[tuple[int | None, str | None]], size: int = WINDOW_WORDS,
                  ) -> list[tuple[int | None, tuple[bytes, ...]]]:
    """Every run of ``size`` words of each item, or the whole item if it is
    shorter; items without words have none."""
    out = {}
    for item_id, text in items:
        own = words(text)
        for k in range(max(len(own) - size + 1, min(len(own), 1))):
            out[item_id, tuple(own[k:k + size])] = None
    return list(out)


def phrase_starts(lists: list[np.ndarray]) -> np.ndarray:
    """Positions where the k-th list's term stands k words further on, for all k."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        at = np.searchsorted(lists[k], starts + k)
        starts = starts[lists[k][np.minimum(at, len(lists[k]) - 1)] == starts + k]
    return starts


def near_spans(lists: list[np.ndarray], span: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of at most ``span`` words that hold every
    list's term, in any order, and begin with one of them."""
    rarest = min(lists, key=len)
    first = []
    for own in lists:
        at = np.searchsorted(rarest, own)
        first.append(own[(at < len(rarest)) & (rarest[np.minimum(at, len(rarest) - 1)] < own + span)])
    starts = np.unique(np.concatenate(first))
    ends = starts + 1
    for own in lists:
        at = np.searchsorted(own, starts)
        keep = (at < len(own)) & (own[np.minimum(at, len(own) - 1)] < starts + span)
        starts, ends, at = starts[keep], ends[keep], at[keep]
        ends = np.maximum(ends, own[at] + 1)
    return starts, ends


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _search(index: DataFrame, items: list[tuple], near_words: int | None) -> DataFrame:
    windows = query_windows(items)
    terms = list(dict.fromkeys(t for _, window in windows for t in window))
    number = {t: k for k, t in enumerate(terms)}
    # One row per window; short windows repeat their first term.
    table = np.array([[number[t] for t in w] + [number[w[0]]] * (WINDOW_WORDS - len(w)) for _, w in windows],
                     dtype=np.int64).reshape(-1, WINDOW_WORDS)
    shared = index.sparkSession.sparkContext.broadcast(
        (terms, table, [len(w) for _, w in windows], [item_id for item_id, _ in windows]))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, table, lengths, item_ids = shared.value
        for batch in batches:
            for shard, segment, doc_ids, doc_words, own_terms, list_ends, positions in zip(*batch.columns):
                own = {t: k for k, t in enumerate(own_terms.as_py().split())}
                local = np.fromiter((own.get(t, -1) for t in terms), np.int64, len(terms))
                ends = np.frombuffer(list_ends.as_buffer(), "<i4")
                positions = np.frombuffer(positions.as_buffer(), "<i4")
                doc_ends = np.cumsum(doc_words.values.to_numpy())
                hits: dict[tuple[int, int | None], list[tuple[int, int]]] = {}
                for w in np.flatnonzero((local[table] >= 0).all(axis=1)):
                    lists = [positions[ends[t - 1] if t else 0:ends[t]] for t in local[table[w, :lengths[w]]]]
                    if near_words is None:
                        starts = phrase_starts(lists)
                        stops = starts + lengths[w]
                    else:
                        starts, stops = near_spans(lists, near_words)
                    rows = np.searchsorted(doc_ends, starts, side="right")
                    for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist()):
                        if start >= 0 and stop <= doc_ends[row]:
                            hits.setdefault((row, item_ids[w]), []).append((start, stop))
                out = []
                for (row, item_id), spans in hits.items():
                    base = doc_ends[row - 1] if row else 0
                    starts, stops = merge_spans(*np.array(spans).T - base)
                    out += [(row, doc_ids.values[row].as_py(), item_id, a, b)
                            for a, b in zip(starts.tolist(), stops.tolist())]
                columns = list(zip(*out)) or [()] * 5
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(out), pa.int32()),
                     pa.array([segment.as_py()] * len(out), pa.int32()),
                     *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                    names=["shard", "segment", "row", "doc_id", "item_id", "start", "end"])

    return index.mapInArrow(matches, MATCH_SCHEMA)


def find_passages(index: DataFrame, benchmark: DataFrame, near_words: int | None = None,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stretches of documents that hold benchmark passages: one row per
    document, item and stretch of words from ``start`` up to ``end``.

    A passage is any run of ten words of an item, or a whole shorter item.
    It matches word for word or, with ``near_words``, where all its words
    stand within so many words in any order.  Items are searched in blocks of
    about ``block_bytes`` of text, each read by every segment."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("text"))
    total = items.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(math.ceil(total / block_bytes), 1)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (
        _search(index, [tuple(r) for r in items.where(block == b).collect()], near_words)
        for b in range(blocks)))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, how many of them lie in benchmark
    passages, the number of items found, and a digest of their ids.

    Repeated items count once; an item without an id marks words but is not
    counted.  Rows with equal or NULL ``doc_id`` are judged one by one."""
    index = build_index(docs)
    key = ["shard", "segment", "row"]
    by_row = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(by_row), F.lit(0))
    hits = (find_passages(index, benchmark)
            .withColumn("new", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
            .groupBy(*key).agg(F.sum("new").alias("n_hit"),
                               F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    rows = index.select("shard", "segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("row", "doc"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(hits, key, "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.doc_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found.  Rows that
    share a ``doc_id`` (NULL included) go together."""
    with temporary(postings(docs), "postings") as index:
        found = written(find_passages(index, benchmark).select(F.col("doc_id").alias("found")).distinct(), "found")
    return docs.select(*DOCUMENTS).join(found, F.col("doc_id").eqNullSafe(F.col("found")), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents of a data folder."""
    return contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
