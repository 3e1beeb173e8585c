"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A text beyond ``chunk_chars`` is encoded chunk by chunk.  Two neighbouring
chunks are spliced at a token that both found at the same place in their
overlap.  That is enough: byte-pair merging gives a sequence of tokens for a
text exactly if it gives each two neighbours for their joined text, and every
pair of the spliced sequence stands side by side in one of the two chunks.
Where no common token turns up, the overlap is doubled, up to the whole text
so far.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read

COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
BATCH_CHARS = 1 << 20


def _offsets(processor, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
    """(begin, end, id) of each token of ``text[start:end]``, placed in the text."""
    found = processor.encode(text[start:end], return_type="offset_mapping")
    return [(start + a, start + b, i) for i, (a, b) in zip(found["ids"], found["offsets"])]


def _count_chunked(processor, text: str, chunk_chars: int, overlap: int) -> int:
    """Tokens of ``text``, encoding about ``chunk_chars`` characters at a time."""
    settled, end = 0, chunk_chars
    left = _offsets(processor, text, 0, end)
    while end < len(text):
        new_end, width = min(end + chunk_chars, len(text)), overlap
        while True:
            start = max(end - width, 0)
            right = _offsets(processor, text, start, new_end)
            if start == 0:
                settled, left = 0, right
                break
            # The last token of a chunk may be cut short, and the first begins
            # with a space that the text need not have.
            places = {token: k for k, token in enumerate(right) if k and token[1] > token[0]}
            common = next((k for k in range(len(left) - 2, 0, -1) if left[k] in places
                           and not processor.is_byte(left[k][2])), None)
            if common is not None:
                settled, left = settled + common, right[places[left[common]]:]
                break
            width *= 2
        end = new_end
    return settled + len(left)


_PROCESSORS: dict[int, object] = {}


def _processor(model: bytes):
    """One tokenizer per Python worker, kept for its later tasks."""
    key = hash(model)
    if key not in _PROCESSORS:
        import sentencepiece
        _PROCESSORS.clear()
        _PROCESSORS[key] = sentencepiece.SentencePieceProcessor(model_proto=model)
    return _PROCESSORS[key]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, chunk_chars: int = 1 << 14,
                 overlap: int = 256) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, UTF-8 bytes and tokens of ``text``, and
    whether the tokens exceed ``limit``.

    No begin, end or padding tokens are counted.  A NULL text counts as empty,
    with no tokens; repeated rows and NULL ids are returned like any other.
    Columns other than ``doc_id`` and ``text`` are not read."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model.value)
        for batch in batches:
            sizes, tokens, waiting, chars = [], [0] * batch.num_rows, [], 0

            def settle() -> None:
                found = processor.encode([t for _, t in waiting], return_type="numpy", num_threads=1)
                for (k, _), ids in zip(waiting, found):
                    tokens[k] = len(ids)
                waiting.clear()

            for k, value in enumerate(batch.column(1)):
                sizes.append(value.as_buffer().size if value.is_valid else 0)
                text = value.as_py() or ""
                if len(text) > chunk_chars:
                    tokens[k] = _count_chunked(processor, text, chunk_chars, overlap)
                elif text:
                    waiting.append((k, text))
                    chars += len(text)
                    if chars >= BATCH_CHARS:
                        settle()
                        chars = 0
            settle()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    return (rows.mapInArrow(counts, COUNTS_SCHEMA)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the documents of a data folder."""
    return count_tokens(read(spark, root, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
