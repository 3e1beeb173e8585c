"""Token files: documents as packed token ids, read back without the tokenizer.

Documents are tokenized in a chosen order and their ids are packed with
Simple-8b (Anh and Moffat, "Index compression using 64-bit words", 2010):
each 64-bit word spends 4 bits on a selector and shares the other 60 among as
many ids as fit at one width.  Ids are cut into blocks that start on a word
boundary; the block offsets allow random access, and packing and unpacking
run over all blocks at once.  A value of more than 60 bits is an escape: its
word holds an index into a list of full-size values.

A token file is a Parquet table with one row per segment of whole documents
(about a million ids), so any store that Spark reaches will do and a lost
task is simply rewritten.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.session import scratch_path

# Letters that no form of normalisation changes, other than their case.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?")

BATCH_CHARS = 1 << 20
KNOWN_CHUNKS = 1_500_000
BLOCK = 128
ESCAPE = 0
# Ids per word, one selector each from 1 on; every id gets 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
HEADER = struct.Struct("<4sIIII")
MAGIC = b"S8B1"

FILE_SCHEMA = ("shard int, segment int, first_token bigint, doc_ids array<bigint>, "
               "doc_tokens array<bigint>, payload binary")
TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned integers below 2^64."""
    values = np.asarray(ids, dtype=np.uint64)
    n = len(values)
    escaped = values >= np.uint64(1 << 60)
    escapes = values[escaped]
    # Bits of each value; 61 keeps an escape out of every shared word.
    bits = np.zeros(n, dtype=np.uint8)
    most = int(values.max(initial=0)).bit_length()
    narrow = values.astype(np.uint32) if most <= 32 else values
    for width in range(min(60, most)):
        bits += narrow >= narrow.dtype.type(1 << width)
    bits[escaped] = 61

    # The greatest selector whose ids all fit, for a word starting anywhere.
    room = BLOCK - np.arange(n) % BLOCK
    room = np.minimum(room, n - np.arange(n))
    selector = np.zeros(n, dtype=np.uint8)
    widest = bits.copy()
    reach = 1
    for s, count in enumerate(COUNTS, start=1):
        while reach < count:
            np.maximum(widest[:max(n - reach, 0)], bits[reach:], out=widest[:max(n - reach, 0)])
            reach += 1
        fits = (widest <= 60 // count) & (room >= count)
        if not fits.any():
            break  # Nor can more ids fit at a smaller width.
        selector[fits] = s

    # Follow the words of all blocks side by side.
    step = np.concatenate([[1], COUNTS])
    starts = np.zeros(n, dtype=bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        starts[at] = True
        at = at + step[selector[at]]
        open_blocks = at < ends
        at, ends = at[open_blocks], ends[open_blocks]
    first = np.flatnonzero(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS, start=1):
        rows = np.flatnonzero(chosen == s)
        for k in range(count):
            words[rows] |= values[first[rows] + k] << np.uint64(k * (60 // count))
    words[chosen == ESCAPE] = np.arange(len(escapes), dtype=np.uint64)
    offsets = np.searchsorted(first, np.arange(0, n, BLOCK)).astype("<u4")
    return (HEADER.pack(MAGIC, n, len(offsets), len(words), len(escapes)) + offsets.tobytes()
            + words.astype("<u8").tobytes() + escapes.astype("<u8").tobytes())


def unpack(payload: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The packed integers, or those of the blocks ``first_block`` up to but
    without ``last_block``."""
    magic, n, n_blocks, n_words, n_escapes = HEADER.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a packed id segment")
    at = HEADER.size
    offsets = np.append(np.frombuffer(payload, "<u4", n_blocks, at), n_words)
    words = np.frombuffer(payload, "<u8", n_words, at + 4 * n_blocks)
    escapes = np.frombuffer(payload, "<u8", n_escapes, at + 4 * n_blocks + 8 * n_words)
    last_block = n_blocks if last_block is None else last_block
    words = words[offsets[first_block]:offsets[last_block]]
    selector = (words >> np.uint64(60)).astype(np.uint8)
    ends = np.cumsum(np.concatenate([[1], COUNTS])[selector])
    out = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint64)
    for s, count in enumerate(COUNTS, start=1):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count):
            out[ends[rows] - count + k] = (words[rows] >> np.uint64(k * (60 // count))) & mask
    rows = selector == ESCAPE
    out[ends[rows] - 1] = escapes[words[rows]]
    return out


class ChunkEncoder:
    """Token ids of whole texts, remembering those of each piece between
    white space.  Only for tokenizers that lower-case texts, drop white space
    and never join text across it; the ids are then the same as for the text
    as a whole."""

    def __init__(self, definition: str, max_chunks: int = KNOWN_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Tokens that end a word, where the tokenizer marks them.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self.max_chunks = max_chunks
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)

    def _learn(self, chunks: list[bytes]) -> None:
        # Plain words, with or without a point or comma, are encoded many at a
        # time and told apart by the tokens that end a word.
        marked, plain, other = self.ends_word.any(), [], []
        for chunk in chunks:
            (plain if marked and PLAIN_WORD.fullmatch(chunk.decode()) else other).append(chunk)
        if plain:
            text = b" ".join(plain).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            parts = np.cumsum([1 + (chunk[-1] in b".,") for chunk in plain])
            self._remember(plain, ids, np.flatnonzero(self.ends_word[ids])[parts - 1] + 1)
        if other:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([c.decode() for c in other], add_special_tokens=False)]
            self._remember(other, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(x) for x in found]))

    def _remember(self, chunks: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        n = len(self.known)
        start = self.ends[n - 1] if n else 0
        while start + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(chunks) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[start:start + len(ids)] = ids
        self.ends[n:n + len(chunks)] = start + ends
        self.known.update(zip(chunks, range(n, n + len(chunks))))

    def _chunks(self, text: str | None) -> list[bytes]:
        data = (text or "").encode()
        lower = data.lower()
        # Special tokens are written in one way only.
        return (data if any(mark in lower for mark in self.marks) else lower).split()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a NULL text has none."""
        split = [self._chunks(text) for text in texts]
        chunks = list(chain.from_iterable(split))
        which = np.fromiter(map(self.known.get, chunks, repeat(-1)), np.int64, len(chunks))
        unknown = np.flatnonzero(which < 0)
        if len(unknown):
            new = dict.fromkeys(chunks[k] for k in unknown)
            if len(self.known) + len(new) > self.max_chunks and self.known:
                self._forget()
                return self.encode(texts)
            self._learn(list(new))
            which[unknown] = [self.known[chunks[k]] for k in unknown]
        ends = self.ends[which]
        sizes = ends - np.where(which > 0, self.ends[which - 1], 0)
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(ends - stops, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        last = np.cumsum([len(own) for own in split], dtype=np.int64)
        return np.split(ids, np.append(0, stops)[last[:-1]])


_ENCODERS: dict[tuple[int, int], ChunkEncoder] = {}


def _encoder(definition: str, max_chunks: int = KNOWN_CHUNKS) -> ChunkEncoder:
    """One encoder per Python worker, kept for its later tasks."""
    key = hash(definition), max_chunks
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(definition, max_chunks)
    return _ENCODERS[key]


def encoded_documents(batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder) -> Iterator[tuple]:
    """(doc_id, ids) of each row, encoding many texts at a time."""
    doc_ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars >= BATCH_CHARS:
                yield from zip(doc_ids, encoder.encode(texts))
                doc_ids, texts, chars = [], [], 0
    yield from zip(doc_ids, encoder.encode(texts))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      order_by: tuple[str, ...] = ("doc_id",), segment_tokens: int = 1 << 20,
                      known_chunks: int = KNOWN_CHUNKS) -> None:
    """Tokenize ``text`` of every row, append ``end_id`` to each document and
    write the ids in the order of the columns ``order_by``.

    A NULL or empty text gives the end id alone.  A NULL ``doc_id`` sorts
    first and is kept; rows equal in ``order_by`` follow each other by text.
    Each Python worker remembers up to ``known_chunks`` words, at about 200
    bytes each.  Columns other than these are not read."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    keys = [F.col(c).alias(f"_order_{i}") for i, c in enumerate(order_by)]
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"), *keys)
    names = [f"_order_{i}" for i in range(len(keys))]
    ordered = (ordered.repartitionByRange(*names).sortWithinPartitions(*names, "text")
               .select("doc_id", "text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        segment = first = 0
        doc_ids, parts, size = [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "first_token": pa.array([first], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                "payload": pa.array([pack(np.concatenate(parts))], pa.binary())})

        for doc_id, ids in encoded_documents(batches, _encoder(definition.value, known_chunks)):
            doc_ids.append(doc_id)
            parts.append(np.append(ids, np.uint32(end_id)))
            size += len(parts[-1])
            if size >= segment_tokens:
                yield row()
                segment, first = segment + 1, first + size
                doc_ids, parts, size = [], [], 0
        if parts:
            yield row()

    ordered.mapInArrow(segments, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, the
    ids as little-endian unsigned 32-bit integers."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("shard", F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)
                         .alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    # One row per write task, so small enough to broadcast at any scale.
    bases = F.broadcast(sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    segments = files.join(bases, "shard").select(
        (F.col("base") + F.col("first_token")).alias("start"), "doc_ids", "doc_tokens", "payload")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, payload in zip(*batch.columns):
                ids = pa.py_buffer(unpack(payload.as_buffer()).astype("<u4"))
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, ids])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(documents, TOKENS_SCHEMA)


def token_digests(docs: DataFrame, tokenizer_file: str, order_by: tuple[str, ...] = ("doc_id",),
                  known_chunks: int = KNOWN_CHUNKS) -> DataFrame:
    """Write ``docs`` as token files in the session's shared folder, read
    them back and return per document where its ids start, how many there are
    and their CRC-32."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file, order_by=order_by, known_chunks=known_chunks)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def in_stored_order(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with their place in the files they
    lie in: ``part``, ``file`` and ``place``.  Rows that come from no file are
    placed by ``doc_id``."""
    try:
        placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                             F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return docs.select("doc_id", "text", F.lit(0).alias("part"), F.lit("").alias("file"), F.col("doc_id").alias("place"))
    part = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("bigint")
    return placed.select("doc_id", "text", part.alias("part"), "file", "place")


def tokenized_in_stored_order(docs: DataFrame) -> DataFrame:
    """Token files of documents whose order is already the one to train in.
    Few words are remembered: the workers also serve the steps before."""
    return token_digests(in_stored_order(docs), default_tokenizer(), order_by=("part", "file", "place"),
                         known_chunks=250_000)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a data folder as token files, in the order of their ids."""
    return token_digests(read(spark, root, "documents"), default_tokenizer())
