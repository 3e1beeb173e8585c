"""Word counting and text statistics over lines of text.

A word is a maximal run of characters that are not Unicode white space
(``sluice.functions.text.words``); case, punctuation and Unicode form are
kept.  Lines carry a ``shard`` (the file they came from) and a ``line_no``.
Every count here is a decomposable aggregate: Spark counts on each task
before the shuffle, so a very frequent word or a shard holding a large
share of the lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import tokens, words
from sluice.operators.joins import join_counted
from sluice.operators.sketches import distinct_count
from sluice.session import checkpointed


def explode_words(lines: DataFrame, col: str = "line", keep: list[str] | None = None,
                  with_position: bool = False, mode: str = "whitespace") -> DataFrame:
    """One row per token occurrence: ``keep`` columns, optionally the 1-based
    ``position`` of the token in its line, and ``word``.  ``mode`` picks the
    token rule (``sluice.functions.text.tokens``); the space modes see one
    line at a time, so split multi-line documents into lines first."""
    keep = list(keep or [])
    toks = tokens(F.col(col), mode)
    if with_position:
        return (lines.select(*keep, F.posexplode(toks).alias("_p", "word"))
                .select(*keep, (F.col("_p") + 1).cast("int").alias("position"), "word"))
    return lines.select(*keep, F.explode(toks).alias("word"))


def word_count(lines: DataFrame, col: str = "line", mode: str = "whitespace") -> DataFrame:
    """Occurrences of each word."""
    return (explode_words(lines, col, mode=mode).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_count_containing(lines: DataFrame, needle: str = "e", col: str = "line",
                          mode: str = "whitespace") -> DataFrame:
    """Occurrences of the words containing ``needle`` (case-sensitive); the
    filter runs before the aggregate."""
    return (explode_words(lines, col, mode=mode).where(F.col("word").contains(needle))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def frequent_words(lines: DataFrame, needle: str = "e", min_count: int = 2,
                   col: str = "line", mode: str = "whitespace") -> DataFrame:
    """Words containing ``needle`` that occur at least ``min_count`` times."""
    return word_count_containing(lines, needle, col, mode).where(F.col("n") >= min_count)


def word_occurrences(lines: DataFrame) -> DataFrame:
    """Map-side view of counting: shard, line_no, position and word."""
    return explode_words(lines, keep=["shard", "line_no"], with_position=True)


def word_count_by_shard(lines: DataFrame, shard: str = "shard", mode: str = "whitespace") -> DataFrame:
    """Occurrences of each word within each shard (a file, document or
    source column), so per-shard counts are reproducible."""
    return (explode_words(lines, keep=[shard], mode=mode).groupBy(shard, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def inverted_index(lines: DataFrame) -> DataFrame:
    """Each word with its total occurrences and the sorted list of shards
    containing it.  Counting per (shard, word) first means the list is built
    from one row per shard, never from raw occurrences."""
    per_shard = word_count_by_shard(lines)
    return (per_shard.groupBy("word")
            .agg(F.sum("n").cast("bigint").alias("n"),
                 F.sort_array(F.collect_list("shard")).cast("array<string>").alias("shards")))


def top_words_per_shard(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every shard (ties by word).  Spark
    turns the ``rank <= k`` filter into a per-task group limit before the
    shuffle."""
    counts = word_count_by_shard(lines)
    w = Window.partitionBy("shard").orderBy(F.col("n").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("shard", F.col("rank").cast("int"), "word", "n"))


def tf_idf(lines: DataFrame) -> DataFrame:
    """tf * ln(S / df) per (shard, word); S counts every shard, with or
    without words.  The number of shards of each word is joined back to the
    stored (shard, word) counts, the most widespread words apart from the
    rest."""
    n_shards = lines.select(F.count_distinct("shard")).scalar()
    counts = checkpointed(word_count_by_shard(lines).withColumnRenamed("n", "tf"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return (join_counted(counts, df, ["word"], "df")
            .select("shard", "word", "tf", "df",
                    (F.col("tf") * F.ln(n_shards / F.col("df"))).alias("tf_idf")))


def approx_distinct_words_per_shard(lines: DataFrame) -> DataFrame:
    """Distinct words per shard, from mergeable sketches of fixed size;
    shards without words give 0."""
    exploded = lines.select("shard", F.explode_outer(words(F.col("line"))).alias("word"))
    return distinct_count(exploded, ["shard"], "word", "n_distinct_est")


def heavy_hitter_words(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all occurrences, with their
    counts.  The total is a scalar subquery and the per-word counts are
    combined on each task, so no word's occurrences meet in one place."""
    counts = word_count(lines)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(phi) * total).select(
        "word", F.col("n").alias("n_est"))


def bigram_count(lines: DataFrame, col: str = "line", mode: str = "whitespace") -> DataFrame:
    """Occurrences of each pair of adjacent words within a line (word pairs
    never span lines)."""
    ws = tokens(F.col(col), mode)
    n = F.size(ws)
    pairs = F.arrays_zip(F.slice(ws, 1, F.greatest(n - 1, F.lit(0))).alias("first"),
                         F.slice(ws, F.lit(2), F.greatest(n - 1, F.lit(0))).alias("second"))
    return (lines.where(F.size(ws) >= 2).select(F.inline(pairs))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))


def _core(word: Column) -> Column:
    """A word in lower case, without leading and trailing characters that are
    no letters, marks or numbers."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$", "")


def stop_word_share(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per shard with words: its words, those found in the list
    ``stop_words(word)``, and their share.  Case and punctuation around a word
    do not matter, neither in the text nor in the list.

    Words are counted per shard before they meet the list, so a common word
    costs one row per shard."""
    listed = stop_words.select(_core(F.col("word")).alias("core"), F.lit(True).alias("listed")).where("core <> ''").distinct()
    counts = (lines.select("shard", F.explode(words("line")).alias("word")).groupBy("shard", "word").agg(F.count("*").alias("n"))
              .withColumn("core", _core(F.col("word"))))
    return (counts.join(listed, "core", "left").groupBy("shard")
            .agg(F.sum("n").alias("n_words"), F.coalesce(F.sum(F.when(F.col("listed"), F.col("n"))), F.lit(0)).alias("n_stop_words"))
            .withColumn("stop_share", F.col("n_stop_words") / F.col("n_words")))
