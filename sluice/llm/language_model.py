"""Fluency of documents under an n-gram model of the whole corpus.

The score of a word is its stupid backoff (Brants et al., "Large Language
Models in Machine Translation", EMNLP 2007): the count of the n-gram that ends
with it over the count of the same n-gram without it, or, where the n-gram is
too rare, 0.4 times the score with one word less of context.

Counts are exact tables partitioned by a hash of the n-gram.  N-grams travel
as sorted arrays of 56-bit hashes rather than as one row each: a segment of
about half a million words sends each bucket of the hash range its distinct n-grams
with their counts, the bucket adds up what all segments sent, and each segment
gets back the totals of its own n-grams, joins them to the words and sums the
logarithms per document.  A frequent n-gram costs one entry per segment, so no
bucket is hotter than another.

The hash range is counted in a few parts, one after the other, and what the
segments sent for one part is removed before the next: most n-grams of three
words occur once, and all of them at a time take several times the disk of the
texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import words
from sluice.llm.tables import read
from sluice.session import shuffles_removed, written

ORDER = 3
MIN_COUNT = 2
BACKOFF = 0.4
# Enough that among a million million n-grams one in 70,000 shares its hash.
HASH_BITS = 56
SEGMENT_WORDS = 1 << 19
BUCKET_NGRAMS = 1 << 20
PARTS = 4

SEGMENTS_SCHEMA = ("shard int, segment int, first_row bigint, doc_ids array<bigint>, starts array<bigint>, "
                   "context int, n_words bigint, vocabulary binary, words binary")


def _planes(numbers: np.ndarray, size: int) -> bytes:
    """Numbers of ``size`` bytes with their first bytes together, then their
    second bytes and so on: those of sorted or small numbers hardly change and
    compress well."""
    return np.ascontiguousarray(numbers.astype(f">u{size}").view(np.uint8).reshape(-1, size).T).tobytes()


def _from_planes(data: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(f">u{size}").ravel().astype(f"u{size}")


def word_segments(docs: DataFrame, order: int, segment_words: int) -> DataFrame:
    """Store the words of ``docs`` as numbers.  A text that does not fit into
    a segment goes on in the next, which repeats its last ``order`` - 1 words
    as ``context``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, row = TaskContext.get().partitionId(), 0, 0
        doc_ids, starts, found, context = [], [], [], 0

        def flush() -> pa.RecordBatch:
            number = {w: k for k, w in enumerate(dict.fromkeys(found))}
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
            own = np.fromiter(map(number.__getitem__, found), np.int32, len(found))
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([row - len(doc_ids) + 1]),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([starts], pa.list_(pa.int64())),
                pa.array([context], pa.int32()), pa.array([len(found) - context]),
                pa.array([hashes.astype("<u8").tobytes()], pa.binary()), pa.array([_planes(own, 4)], pa.binary())],
                names=["shard", "segment", "first_row", "doc_ids", "starts", "context", "n_words", "vocabulary", "words"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own, at = words(text.as_py()), 0
                row += 1
                doc_ids.append(doc_id)
                starts.append(len(found))
                while len(found) + len(own) - at > segment_words + context:
                    stop = at + segment_words + context - len(found)
                    found += own[at:stop]
                    yield flush()
                    context = min(order - 1, stop)
                    segment, at = segment + 1, stop
                    doc_ids, starts, found = [doc_id], [0], own[stop - context:stop]
                found += own[at:]
        if doc_ids:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return written(rows.mapInArrow(segments, SEGMENTS_SCHEMA), "words")


def ngram_hashes(vocabulary: np.ndarray, numbers: np.ndarray, starts: np.ndarray, order: int,
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Per n from 1 to ``order`` and word, the hash of the n-gram that ends
    there, and how many words of the document come before the word."""
    own = vocabulary[numbers]
    place = np.arange(len(own))
    before = place - np.repeat(starts, np.diff(np.append(starts, len(own))))
    grams = np.zeros((order, len(own)), dtype=np.uint64)
    gram = own
    for n in range(order):
        if n:
            gram = np.append(np.uint64(0), gram[:-1]) * np.uint64(0x9E3779B97F4A7C15) + own
        # Finaliser of the SplitMix64 generator, for evenly spread top bits.
        mixed = gram + np.uint64(n)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        gram = mixed ^ (mixed >> np.uint64(31))
        grams[n] = gram >> np.uint64(64 - HASH_BITS)
    return grams, before


def _grams_of(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    return ngram_hashes(np.frombuffer(row["vocabulary"], "<u8"), _from_planes(row["words"], 4),
                        np.array(row["starts"], dtype=np.int64), order)


def _whole(grams: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Which n-grams lie within one document."""
    return before >= np.arange(len(grams))[:, None]


def local_counts(grams: np.ndarray, wanted: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``wanted`` n-grams of a segment in ascending order and how
    often each occurs, leaving out those that end in the context: they were
    counted in the segment before, but their totals are needed here too."""
    keys, counts = np.unique(grams[wanted], return_counts=True)
    again = grams[:, :context][wanted[:, :context]]
    np.subtract.at(counts, np.searchsorted(keys, again), 1)
    return keys, counts


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal parts of the hash range begins in sorted keys."""
    limits = np.array([(b << HASH_BITS) // buckets for b in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, limits), len(keys))


def fluency(docs: DataFrame, order: int = ORDER, min_count: int = MIN_COUNT, segment_words: int = SEGMENT_WORDS,
            bucket_ngrams: int = BUCKET_NGRAMS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``score``, the mean
    natural logarithm of its words' backoff scores under the n-grams of all
    rows.

    N-grams seen fewer than ``min_count`` times count as unseen, so a text is
    not praised for phrases of its own.  The first words of a text are scored
    with the context there is.  Words are lower-cased runs of letters and
    digits; a NULL or empty text has none and gets a NULL score.  Repeated
    rows count and are returned as often as they occur, and columns other than
    ``doc_id`` and ``text`` are not read."""
    segments = word_segments(docs, order, segment_words)
    total = segments.select(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    buckets = PARTS * max(math.ceil(order * total / bucket_ngrams / PARTS), 1)

    def send(batches: Iterator[pa.RecordBatch], part_no: int) -> Iterator[pa.RecordBatch]:
        first, end = (np.uint64((k << HASH_BITS) // PARTS) for k in (part_no, part_no + 1))
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                grams, before = _grams_of(row, order)
                wanted = _whole(grams, before) & (grams >= first) & (grams < end)
                keys, counts = local_counts(grams, wanted, row["context"])
                edges = _bucket_edges(keys, buckets)
                for b in np.flatnonzero(np.diff(edges)):
                    part = slice(edges[b], edges[b + 1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b], pa.int32()), pa.array([row["shard"]], pa.int32()), pa.array([row["segment"]], pa.int32()),
                         pa.array([_planes(keys[part], 8)], pa.binary()), pa.array([_planes(counts[part], 4)], pa.binary())],
                        names=["bucket", "shard", "segment", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        sent = [_from_planes(k.as_py(), 8) for k in table.column("keys")]
        counts = np.concatenate([_from_planes(c.as_py(), 4) for c in table.column("counts")])
        which = np.unique(np.concatenate(sent), return_inverse=True)[1]
        totals = np.bincount(which, weights=counts)[which]
        parts = np.split(totals, np.cumsum([len(s) for s in sent])[:-1])
        return (table.drop_columns(["keys", "counts"])
                .append_column("totals", pa.array([_planes(p, 8) for p in parts], pa.binary())))

    def score(own: pa.Table, found: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        grams, before = _grams_of(row, order)
        whole = _whole(grams, before)
        parts = sorted(found.select(["bucket", "totals"]).to_pylist(), key=lambda p: p["bucket"])
        totals = np.concatenate([np.zeros(0)] + [_from_planes(p["totals"], 8) for p in parts])
        counts = np.zeros(grams.shape, dtype=np.float64)
        counts[whole] = totals[np.unique(grams[whole], return_inverse=True)[1]]
        scores = np.log(np.maximum(counts[0], 1) / total)
        for n in range(1, order):
            shorter = np.append(0.0, counts[n - 1][:-1])
            common = counts[n] >= min_count
            backed_off = np.where(before >= n, scores + math.log(BACKOFF), scores)
            scores = np.where(common, np.log(np.maximum(counts[n], 1) / np.maximum(shorter, 1)), backed_off)
        scores[:row["context"]] = 0.0
        starts = np.array(row["starts"], dtype=np.int64)
        sums = np.diff(np.append(0.0, np.cumsum(scores))[np.append(starts, len(scores))])
        sizes = np.diff(np.append(starts, len(scores)))
        sizes[0] -= row["context"]
        return pa.table({
            "shard": pa.array([row["shard"]] * len(starts), pa.int32()),
            "row": row["first_row"] + np.arange(len(starts)), "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_words": sizes, "total": sums})

    def counted(part_no: int) -> DataFrame:
        sent = (segments.select("shard", "segment", "starts", "context", "vocabulary", "words")
                .mapInArrow(lambda batches: send(batches, part_no),
                            "bucket int, shard int, segment int, keys binary, counts binary"))
        return written(sent.groupBy("bucket").applyInArrow(add_up, "bucket int, shard int, segment int, totals binary"), "totals")

    with shuffles_removed(docs.sparkSession):
        counts = reduce(DataFrame.unionAll, [counted(k) for k in range(PARTS)])
    scored = (segments.groupBy("shard", "segment").cogroup(counts.groupBy("shard", "segment"))
              .applyInArrow(score, "shard int, row bigint, doc_id bigint, n_words bigint, total double"))
    return (scored.groupBy("shard", "row", "doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
            .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score")))


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """Fluency of the documents of a data folder."""
    return fluency(read(spark, root, "documents"))
