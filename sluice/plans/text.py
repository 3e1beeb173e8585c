"""Text analyses bound to the ``text_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import text as ops
from sluice.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count(_lines(spark, root))


def word_count_containing_e(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_containing(_lines(spark, root), needle="e")


def frequent_e_words(spark: SparkSession, root: str) -> DataFrame:
    return ops.frequent_words(_lines(spark, root), needle="e", min_count=2)


def word_occurrence_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_occurrences(_lines(spark, root))


def word_count_by_shard(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_count_by_shard(_lines(spark, root))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return ops.inverted_index(_lines(spark, root))


def top_words_per_shard(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_words_per_shard(_lines(spark, root), k=10)


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    return ops.tf_idf(_lines(spark, root))


def approx_distinct_words_per_shard(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_words_per_shard(_lines(spark, root))


def heavy_hitter_words(spark: SparkSession, root: str) -> DataFrame:
    return ops.heavy_hitter_words(_lines(spark, root), phi=0.001)


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.bigram_count(_lines(spark, root))


# Words in SQL: runs of characters outside the Unicode White_Space set.
def shard_language_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.stop_word_share(read_table(spark, root, "text_lines"), read_table(spark, root, "stop_words"))


WORDS_SQL = r"""
WITH words AS (
  SELECT shard, line_no,
         regexp_extract_all(line, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS ws
  FROM text_lines
), occurrences AS (
  SELECT shard, line_no, unnest(generate_series(1, len(ws))) AS position, unnest(ws) AS word
  FROM words WHERE len(ws) > 0
)
"""

WORD_COUNT_SQL = WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM occurrences GROUP BY word
"""

WORD_COUNT_CONTAINING_E_SQL = WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM occurrences WHERE contains(word, 'e') GROUP BY word
"""

FREQUENT_E_WORDS_SQL = WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM occurrences WHERE contains(word, 'e')
GROUP BY word HAVING count(*) >= 2
"""

WORD_OCCURRENCE_ROWS_SQL = WORDS_SQL + """
SELECT shard, line_no, CAST(position AS INTEGER) AS position, word FROM occurrences
"""

WORD_COUNT_BY_SHARD_SQL = WORDS_SQL + """
SELECT shard, word, CAST(count(*) AS BIGINT) AS n FROM occurrences GROUP BY shard, word
"""

INVERTED_INDEX_SQL = WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS n, list_sort(list(DISTINCT shard)) AS shards
FROM occurrences GROUP BY word
"""

TOP_WORDS_PER_SHARD_SQL = WORDS_SQL + """
, counts AS (SELECT shard, word, count(*) AS n FROM occurrences GROUP BY shard, word)
SELECT shard, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM (
  SELECT shard, word, n, row_number() OVER (PARTITION BY shard ORDER BY n DESC, word ASC) AS rank FROM counts
) WHERE rank <= 10
"""

TF_IDF_SQL = WORDS_SQL + """
, counts AS (SELECT shard, word, count(*) AS tf FROM occurrences GROUP BY shard, word),
df AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
s AS (SELECT count(DISTINCT shard) AS n_shards FROM text_lines)
SELECT c.shard, c.word, CAST(c.tf AS BIGINT) AS tf, CAST(d.df AS BIGINT) AS df,
       c.tf * ln((SELECT n_shards FROM s) / d.df) AS tf_idf
FROM counts c JOIN df d USING (word)
"""

HEAVY_HITTER_WORDS_SQL = WORDS_SQL + """
, counts AS (SELECT word, count(*) AS n FROM occurrences GROUP BY word)
SELECT word, CAST(n AS BIGINT) AS n_est FROM counts
WHERE n >= 0.001 * (SELECT sum(n) FROM counts)
"""

BIGRAM_COUNT_SQL = WORDS_SQL + """
, pairs AS (
  SELECT unnest(list_zip(ws[1:len(ws) - 1], ws[2:len(ws)])) AS p FROM words WHERE len(ws) >= 2
)
SELECT p[1] AS first, p[2] AS second, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY 1, 2
"""

SHARD_LANGUAGE_MIX_SQL = WORDS_SQL + r"""
, cores AS (
  SELECT shard, regexp_replace(lower(word), '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g') AS core FROM occurrences
), listed AS (
  SELECT DISTINCT regexp_replace(lower(word), '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g') AS core FROM stop_words
)
SELECT shard, count(*) AS n_words, count(*) FILTER (core <> '' AND core IN (SELECT core FROM listed)) AS n_stop_words,
       count(*) FILTER (core <> '' AND core IN (SELECT core FROM listed)) / count(*) AS stop_share
FROM cores GROUP BY shard
"""
