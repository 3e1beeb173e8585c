"""How the sources of a corpus differ from each other and from their language
in the terms they use.

Only terms that occur in several documents of a language are compared.  They
are found by iceberg queries on growing prefixes (after Fang et al., "Computing
iceberg queries efficiently", VLDB 1998): a term occurs in no more documents
than any of its prefixes, so once a prefix is too rare no term that starts with
it has to be counted.  The long tail of words that occur once never reaches a
shuffle as whole words.

The texts are split into terms once and kept as segments: the distinct terms of
some thousand documents, and which document has which of them how often.  Every
level counts in the segments first, so a frequent prefix costs one row each.
The prefixes that survive a level go to the next as a bitmap of limited size.
Two of them may share a bit, and a rare one then lives on for a level; the last
count is of whole terms and exact.

Shares are compared in billionths, as whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.session import LARGE_ROWS, rows_one_by_one, written

MIN_DOCS = 3
TOP_TERMS = 200
PREFIX_BYTES = (4, 8)
# Prefixes of up to eight bytes each of these.
HEAD_PARTS = 1
SEGMENT_WORDS = 1 << 20
SEGMENT_TERMS = 1 << 18
# 32 MB for a billion terms or more; a bit for each surviving prefix, and seven to spare, below that.
MAX_FILTER_BITS = 1 << 28
TERM = re.compile(r"[^\x00-\x60\x7B-\x7F]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BATCH_ROWS = 1 << 17
SEGMENTS_SCHEMA = "langs array<string>, sources array<string>, terms binary, term_langs binary, docs binary, numbers binary, counts binary"


def term_segments(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The terms of ``docs`` in segments.  ``langs`` and ``sources`` have an
    entry per document.  ``terms`` are the distinct terms of each language,
    with a document of that language in ``term_langs``, and ``docs``,
    ``numbers`` and ``counts`` say which document has which term how often."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start():
            following = count().__next__
            return [], [], defaultdict(lambda: defaultdict(following)), [], [], [], 0

        def row() -> pa.RecordBatch:
            terms = [t for own in number.values() for t in own]
            place = np.argsort(np.fromiter((k for own in number.values() for k in own.values()), np.int64, len(terms)))
            spoken = np.repeat([langs.index(lang) for lang in number], [len(own) for own in number.values()])[place]
            arrays = [spoken] + [np.concatenate([np.zeros(0, np.int32), *part]) for part in (owners, numbers, counts)]
            return pa.RecordBatch.from_pydict({
                "langs": pa.array([langs], pa.list_(pa.string())), "sources": pa.array([sources], pa.list_(pa.string())),
                "terms": pa.array(["\n".join([terms[k] for k in place]).encode()], pa.binary()),
                **{name: pa.array([a.astype("<i4").tobytes()], pa.binary())
                   for name, a in zip(("term_langs", "docs", "numbers", "counts"), arrays)}})

        langs, sources, number, owners, numbers, counts, size = start()
        for batch in batches:
            for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = Counter(TERM.findall((text.as_py() or "").encode().translate(LOWER).decode()))
                owners.append(np.full(len(found), len(langs), np.int32))
                numbers.append(np.fromiter(map(number[lang].__getitem__, found), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int32, len(found)))
                langs.append(lang)
                sources.append(source)
                size += found.total()
                if size >= segment_words or sum(map(len, number.values())) >= SEGMENT_TERMS:
                    yield row()
                    langs, sources, number, owners, numbers, counts, size = start()
        if langs:
            yield row()

    rows = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    return written(rows.mapInArrow(segments, SEGMENTS_SCHEMA), "terms", LARGE_ROWS)


class Segment:
    """A stored segment."""

    def __init__(self, row: dict):
        self.langs, self.sources = row["langs"], row["sources"]
        self.terms = row["terms"].split(b"\n") if row["terms"] else []
        self.term_langs, self.docs, self.numbers, self.counts = (
            np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("term_langs", "docs", "numbers", "counts"))
        # The first bytes of each term, eight to a number, as far as any prefix reaches.
        self.heads = np.array(self.terms, dtype=f"S{8 * HEAD_PARTS}").view("<u8").reshape(-1, HEAD_PARTS)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Of each term, a hash of its language and first ``size`` bytes.  A
        shorter term goes on with zero bytes, so it is no prefix of others."""
        seeds = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in {self.langs[k] for k in np.unique(self.term_langs)}}
        mixed = np.array([seeds.get(lang, 0) for lang in self.langs], dtype=np.uint64)[self.term_langs]
        for k in range(-(-size // 8)):
            # Finaliser of the SplitMix64 generator.
            mixed = (mixed ^ (self.heads[:, k] & np.uint64((1 << 8 * min(size - 8 * k, 8)) - 1))) * np.uint64(0x9E3779B97F4A7C15)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            mixed ^= mixed >> np.uint64(31)
        return mixed

    def keep(self, size: int, bits: np.ndarray) -> None:
        """Drop the terms that start with too rare a prefix of ``size`` bytes."""
        slots = (self.prefix_hashes(size) & np.uint64(64 * len(bits) - 1)).astype(np.int64)
        alive = ((bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)
        kept = alive[self.numbers]
        self.docs, self.numbers, self.counts = self.docs[kept], self.numbers[kept], self.counts[kept]


def _segments(batches: Iterator[pa.RecordBatch], filters: list) -> Iterator[Segment]:
    for batch in batches:
        for k in range(batch.num_rows):
            segment = Segment({name: batch.column(name)[k].as_py() for name in batch.schema.names})
            if filters and segment.terms:
                size, bits = filters[-1]
                segment.keep(size, bits.value)
            yield segment


def frequent_prefixes(segments: DataFrame, size: int, filters: list, min_docs: int) -> np.ndarray:
    """Bitmap of the languages' prefixes of ``size`` bytes with at least
    ``min_docs`` documents, among those that ``filters`` have let through."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _segments(batches, filters):
            if s.terms:
                prefixes, own = np.unique(s.prefix_hashes(size), return_inverse=True)
                found = np.sort(s.docs * len(prefixes) + own[s.numbers])
                once = found[np.flatnonzero(np.diff(found, prepend=-1))]
                n = np.bincount(once % len(prefixes), minlength=len(prefixes))
                yield pa.RecordBatch.from_arrays([pa.array(prefixes.view(np.int64)[n > 0]), pa.array(n[n > 0].astype(np.int64))],
                                                 names=["prefix", "n"])

    frequent = written(segments.mapInArrow(counts, "prefix bigint, n bigint").groupBy("prefix").agg(F.sum("n").alias("n"))
                       .where(F.col("n") >= min_docs).select("prefix"), "prefixes")
    bits = min(1 << max((8 * frequent.count()).bit_length(), 16), MAX_FILTER_BITS)
    slot = F.col("prefix").bitwiseAND(F.lit(bits - 1))
    words = (frequent.groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(prefix & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(bits // 64, dtype=np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bitmap


def frequent_terms(segments: DataFrame, min_docs: int = MIN_DOCS, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``, its occurrences there, for the
    terms in at least ``min_docs`` documents of their language; ``lang_n``
    counts them in all sources, and one row of each term is its ``first``."""
    spark, filters = segments.sparkSession, []
    for size in prefix_bytes:
        filters.append((size, spark.sparkContext.broadcast(frequent_prefixes(segments, size, filters, min_docs))))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _segments(batches, filters):
            source = {name: k for k, name in enumerate(dict.fromkeys(s.sources))}
            doc_source = np.array([source[name] for name in s.sources], dtype=np.int64)
            pairs, which = np.unique(s.numbers * len(source) + doc_source[s.docs], return_inverse=True)
            docs, n = (np.bincount(which, weights=w, minlength=len(pairs)).astype(np.int64) for w in (None, s.counts))
            langs, sources, terms = pa.array(s.langs), pa.array(source, pa.string()), pa.array(s.terms, pa.binary()).cast(pa.string())
            for k in range(0, len(pairs), BATCH_ROWS):
                term, own = np.divmod(pairs[k:k + BATCH_ROWS], len(source))
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(s.term_langs[term])), sources.take(pa.array(own)), terms.take(pa.array(term)),
                     pa.array(docs[k:k + BATCH_ROWS]), pa.array(n[k:k + BATCH_ROWS])], names=["lang", "source", "term", "docs", "n"])

    found = segments.mapInArrow(counts, "lang string, source string, term string, docs bigint, n bigint")
    per_source = found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    everywhere = Window.partitionBy("lang", "term")
    return (per_source.withColumn("lang_docs", F.sum("docs").over(everywhere)).withColumn("lang_n", F.sum("n").over(everywhere))
            .withColumn("first", F.col("source") == F.min("source").over(everywhere))
            .where(F.col("lang_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n", "first"))


def share(n: str, size: str) -> Column:
    """Share of a term with ``n`` occurrences in billionths, one more for each
    term counted in ``size`` so that none is zero."""
    return F.expr(f"1 + (1000000000BD * ({n} + 1)) div {size}")


def surplus(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Per ``lang`` and ``source`` of ``docs``, ranked from 1 by ``value``:

    * ``part`` = ``pair``: every other source of the language (``item``), with
      the chi-square distance of its term shares;
    * ``part`` = ``term``: the ``top`` terms that the source uses more than its
      language does, with their part of the distance to the language.

    A NULL text, language or source counts as empty.  Groups without terms are
    compared too, a language without frequent terms has distances of 0, ties go
    to the first item in UTF-8 order, and every row counts as a document of its
    own, repeated ones too.  Other columns are not read."""
    segments = term_segments(docs)
    with rows_one_by_one(docs.sparkSession):
        terms = written(frequent_terms(segments, min_docs), "frequent-terms")
    groups = segments.select(F.explode(F.arrays_zip("langs", "sources")).alias("g")).select(
        F.col("g.langs").alias("lang"), F.col("g.sources").alias("source")).distinct()
    vocabulary = terms.where("first").groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    # One row per source.  Stored, so the numbers stay the same.
    sizes = written(
        groups.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used")), ["lang", "source"], "left")
        .join(vocabulary, "lang", "left").na.fill(0)
        .withColumn("size", F.col("total") + F.col("v")).withColumn("lang_size", F.col("lang_total") + F.col("v"))
        .withColumn("p0", F.when(F.col("v") > 0, share("0", "size")))
        .withColumn("id", F.monotonically_increasing_id()), "source-sizes")

    shares = written(terms.join(sizes, ["lang", "source"]).select(
        "id", "lang", "term", share("n", "size").alias("p"), "p0", share("lang_n", "lang_size").alias("q")), "term-shares")
    by_value = Window.partitionBy("id").orderBy(F.col("value").desc(), "item")
    typical = (shares.where("p > q").select("id", F.lit("term").alias("part"), F.col("term").alias("item"),
                                            F.expr(surplus("p", "q")).alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    # A term is in both sources, in one, or in neither.  Those in one are added
    # up by how often they occur, as if the other lacked them all; where both
    # have a term, that is taken back.
    ours = sizes.select("lang", "id", "p0", "used", "v")
    theirs = sizes.select("lang", F.col("id").alias("other"), F.col("p0").alias("q0"), F.col("used").alias("other_used"))
    levels = shares.groupBy("lang", "id", "p", "p0").agg(F.count("*").alias("k"))
    their_levels = levels.select("lang", F.col("id").alias("other"), F.col("p").alias("q"), "k")
    their_shares = shares.select("lang", "term", F.col("id").alias("other"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    sums = [
        (ours.join(theirs, "lang"), f"coalesce((v - used - other_used) * ({surplus('p0', 'q0')}), 0)"),
        (levels.join(theirs, "lang"), f"k * ({surplus('p', 'q0')})"),
        (their_levels.join(ours, "lang"), f"k * ({surplus('p0', 'q')})"),
        (shares.drop("q").join(their_shares, ["lang", "term"]),
         f"{surplus('p', 'q')} - {surplus('p', 'q0')} - {surplus('p0', 'q')} + {surplus('p0', 'q0')}")]
    distances = reduce(DataFrame.unionAll, [
        rows.where("id <> other").select("id", "other", F.expr(value).alias("value")) for rows, value in sums])
    distances = (distances.groupBy("id", "other").agg(F.sum("value").alias("value"))
                 .join(sizes.select(F.col("id").alias("other"), F.col("source").alias("item")), "other")
                 .select("id", F.lit("pair").alias("part"), "item", "value")
                 .withColumn("rank", F.row_number().over(by_value)))
    return (distances.unionAll(typical).join(sizes.select("id", "lang", "source"), "id")
            .select("lang", "source", "part", "item", "value", "rank"))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources in a data folder's documents."""
    return source_divergence(read(spark, root, "documents"))
