"""Quality rules whose cutoffs follow the corpus.

Each document is measured once.  Per language and source, mergeable quantile
sketches (KLL; Karnin, Lang and Liberty, FOCS 2016) describe how each measure
is distributed there, and a document is rejected where it lies far outside
what is usual for its group.  The sketches have a fixed size, so a source
with a third of all rows costs no more than any other.  A group of few
documents says little about what is usual, so it takes the cutoffs of its
language, whose sketches are merged from those of its sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import DOCUMENTS, read
from sluice.session import written

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside a run of ``size`` words that occurs more than once."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    run = own[:n]
    for k in range(1, size):
        # Runs are numbered anew after each word, so the numbers stay small.
        run = np.unique(run * len(number) + own[k:k + n], return_inverse=True)[1]
    twice = np.flatnonzero(np.bincount(run)[run] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The MEASURES of a text: words between ASCII white space, the characters
    in them, symbols, lines with a word that repeat an earlier line, and words
    in repeated runs.  A NULL text has none of them."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text or "") - len(data) + sum(map(len, words)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def with_measures(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Some ``columns`` of documents as a struct ``doc``, and the struct ``m``
    of their MEASURES."""
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])

    @F.arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES)).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))

    return docs.select(F.struct(*columns).alias("doc"), measured("text").alias("m"))


def _per_word(name: str) -> Column:
    return F.when(F.col("m.n_words") > 0, F.col(f"m.{name}") / F.col("m.n_words"))


# What is compared, the least excess over the middle of the group that counts
# as unusual, and the least shortfall (None: low values are fine).
RULES = {
    "symbols": ("n_symbols", 0.1, None),
    "repeated_lines": ("n_dup_lines", 0.1, None),
    "word_length": ("word_chars", 4.0, 2.0),
}
SPREADS = 6.0
# Fewer documents than this do not set cutoffs of their own.
GROUP_DOCUMENTS = 100


def cutoffs(measured: DataFrame, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Per ``lang`` and ``source``: the highest and lowest usual value of each
    rule, from quantile sketches over all its documents or, where fewer than
    ``group_documents`` have words, over all documents of the language.

    The middle half of a group sets the scale.  For a high cutoff the spread
    below the median counts and for a low one the spread above, so that junk
    making up nearly half of a group does not shift its own cutoff."""
    sketches = written(measured.groupBy(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source")).agg(
        *(F.kll_sketch_agg_double(_per_word(column)).alias(rule) for rule, (column, _, _) in RULES.items())), "sketches")
    # Stored, so that a language with most of the sources does not meet them in one task.
    languages = written(sketches.groupBy(F.col("lang").alias("language")).agg(
        *(F.kll_merge_agg_double(rule).alias(f"{rule}_all") for rule in RULES)), "languages")
    sketches = sketches.join(languages, F.col("lang").eqNullSafe(F.col("language"))).select("lang", "source", *(
        F.when(F.kll_sketch_get_n_double(rule) < group_documents, F.col(f"{rule}_all")).otherwise(F.col(rule)).alias(rule)
        for rule in RULES))
    out = []
    for rule, (_, above, below) in RULES.items():
        low, middle, high = (F.when(F.kll_sketch_get_n_double(rule) > 0,
                                    F.kll_sketch_get_quantile_double(rule, F.lit(q))) for q in (0.25, 0.5, 0.75))
        out.append((middle + SPREADS * (middle - low) + above).alias(f"{rule}_max"))
        if below is not None:
            out.append((middle - SPREADS * (high - middle) - below).alias(f"{rule}_min"))
    return sketches.select("lang", "source", *out)


def verdicts(docs: DataFrame, columns: list[str] = DOCUMENTS) -> DataFrame:
    """``doc``, ``m``, ``base_failed`` and ``kept`` for every row of ``docs``;
    ``columns`` names those that ``doc`` keeps, language and source included.

    ``base_failed``: under ten words, or over a fifth of them in repeated runs
    (so a NULL or empty text fails).  ``kept``: the others within the cutoffs
    of their language and source, where NULLs form groups of their own."""
    measured = written(with_measures(docs, columns), "measures")
    # One row per language and source.  Stored, its size is known, and Spark
    # sends it to the documents instead of moving them.
    limits = written(cutoffs(measured), "cutoffs")
    usual = reduce(Column.__and__, (
        _per_word(column) <= F.col(f"{rule}_max") if below is None else
        _per_word(column).between(F.col(f"{rule}_min"), F.col(f"{rule}_max"))
        for rule, (column, _, below) in RULES.items()))
    failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    same_group = F.col("doc.lang").eqNullSafe(F.col("lang")) & F.col("doc.source").eqNullSafe(F.col("source"))
    return (measured.join(limits, same_group, "left")
            .select("doc", "m", failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(False))).alias("kept")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules."""
    return verdicts(docs).where("kept").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdicts for the documents of a data folder."""
    return verdicts(read(spark, root, "documents"), ["doc_id", "lang", "source"]).select(
        "doc.doc_id", "m.*", "base_failed", "kept")
