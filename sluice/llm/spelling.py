"""Spelling variants in a corpus: words one letter apart, and for rare ones the
common word that they are probably meant to be.

Pairs are found by asymmetric chunks (after Qin et al., "Efficient exact edit
similarity query processing with the asymmetric signature scheme", SIGMOD
2011).  A word is cut into two disjoint chunks.  One edit leaves one of them
whole, so the other word has that chunk among its positional grams: in the same
place if it comes before the edit, and otherwise moved by the difference in
length, which is one letter at most.  Only grams in these places can join and
only they are sent.

Half a short word is common to thousands of others.  The edit also spares half
of the chunk that it hits, so this half belongs to the join key too.  What is
left to verify are a few letters, and a key with many words stays rare.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import written

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
LETTERS = "a-zÀ-ÿ"
REMEMBERED_WORDS = 500_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of at least
    ``min_letters`` letters A-Z and U+00C0 to U+00FF that occur ``min_count``
    times.  Only A-Z are lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(word.findall((text.as_py() or "").encode().translate(LOWER).decode()))
                if len(seen) >= REMEMBERED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})

    return (docs.select("text").mapInArrow(counts, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _chunks(words: DataFrame, longer: int) -> DataFrame:
    """The join keys of each word for an edit in each half of its two chunks:
    ``spared`` holds the whole chunk and the other half of the hit one,
    ``hit`` the letters that remain to be compared.

    With ``longer`` = 1 the keys are those under which a word with one letter
    less looks for this one: the hit half has one letter more, and what
    follows it is moved by one."""
    size = F.length("word") - longer
    edges = [F.lit(0), F.floor(size / 4), F.floor(size / 2), F.floor(3 * size / 4), size]

    def key(k: int) -> Column:
        start, width = edges[k].cast("int"), (edges[k + 1] - edges[k] + longer).cast("int")
        word = F.col("word")
        return F.struct(F.lit(k).alias("half"),
                        F.concat(F.substring(word, F.lit(1), start), F.substring(word, start + width + 1, F.length(word))).alias("spared"),
                        F.substring(word, start + 1, width).alias("hit"))

    return (words.select("word", "n", size.alias("size"), F.explode(F.array(*map(key, range(4)))).alias("key"))
            .select("word", "n", "size", "key.*"))


def one_edit_apart(words: DataFrame) -> DataFrame:
    """Every pair of ``words(word, n)`` that differ by one inserted, deleted or
    replaced letter, once: ``word``, ``n``, ``near`` and ``near_n``.  Words are
    distinct and have at least four letters."""
    own = _chunks(words, 0)
    grams = own.withColumn("longer", F.lit(0)).unionByName(_chunks(words, 1).withColumn("longer", F.lit(1)))
    other = grams.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "size", "half", "spared",
                         F.col("hit").alias("near_hit"), "longer")
    # A letter inserted between two halves fits into both; the first one counts.
    first = (F.col("half") == 0) | (F.expr("substring(near_hit, 2)") != F.col("hit"))
    wanted = F.when(F.col("longer") == 1, first).otherwise(F.col("word") < F.col("near"))
    return (own.join(other, ["size", "half", "spared"])
            .where(wanted & (F.levenshtein("hit", "near_hit") == 1))
            .select("word", "n", "near", "near_n"))


def last_forms(forms: DataFrame, links: int) -> DataFrame:
    """``word`` and ``root``: where a chain of at most ``links`` steps from
    ``word`` to ``form`` ends.  Each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(links, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Per word of ``docs`` (see :func:`count_words`): ``n``; ``n_near``, how
    many other words are one edit away; ``form``, the most frequent of them
    (of several the first in code-point order) if it occurs at least ``ratio``
    times as often, with its count ``form_n``; and ``root``, the last form of
    the chain, or the word itself.

    ``min_letters`` is at least 4 and ``ratio`` at least 2.  NULL and empty
    texts have no words, repeated rows count again, and words of any length
    are compared whole.  Only the column ``text`` is read."""
    words = written(count_words(docs, min_letters, min_count), "words")
    pairs = one_edit_apart(words)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")).alias("near")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("n"), "word").alias("near")))).alias("p")).select("p.*")
    rows = (words.select("word", "n", F.lit(None).cast("struct<n: bigint, word: string>").alias("near"))
            .unionAll(both.select("word", F.lit(None).cast("bigint"), "near")))
    best = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("near"))
    common = -F.col("near.n") >= ratio * F.col("n")
    found = written(best.select("word", "n", "n_near", F.when(common, F.col("near.word")).alias("form"),
                                F.when(common, -F.col("near.n")).alias("form_n")), "variants")
    # Each step multiplies the count by the ratio at least.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = last_forms(found.where("form is not null").select("word", "form"), math.ceil(math.log(most, ratio)))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
