"""City analyses bound to the ``city_lines`` table of a data folder.

Each function takes ``(spark, root)``, where ``root`` is the folder holding
the Parquet tables, and returns a lazy DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over the tables as views; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import cities as ops
from sluice.sources.tables import read_table


def city_rows(spark: SparkSession, root: str, keep_line: bool = False) -> DataFrame:
    lines = read_table(spark, root, "city_lines")
    return ops.parse_city_lines(lines, keep=["file", "line_no"], keep_line=keep_line)


def parse_city_lines(spark: SparkSession, root: str) -> DataFrame:
    return city_rows(spark, root)


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_summary(city_rows(spark, root))


def state_code_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_code_summary(city_rows(spark, root))


def big_counties(spark: SparkSession, root: str) -> DataFrame:
    return ops.big_counties(city_rows(spark, root))


def big_counties_per_state(spark: SparkSession, root: str) -> DataFrame:
    return ops.big_counties_per_state(city_rows(spark, root))


def zip_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ops.zip_count_histogram(city_rows(spark, root))


def approx_population_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.population_quantiles(city_rows(spark, root))


def zip_code_directory(spark: SparkSession, root: str) -> DataFrame:
    return ops.zip_code_directory(city_rows(spark, root))


def zip_count_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return ops.zip_count_disagreements(city_rows(spark, root))


def duplicate_city_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_city_ids(city_rows(spark, root, keep_line=True))


def city_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return ops.city_file_quality(read_table(spark, root, "city_lines"))


# Parsed city rows in SQL: the shared first step of the city queries below.
CITY_ROWS_SQL = r"""
WITH split_lines AS (
  SELECT file, line_no, line, string_split(line, chr(9)) AS f FROM city_lines
), city_rows AS (
  SELECT file, line_no, line,
         nullif(f[1], '') AS city, nullif(f[2], '') AS state_abbr,
         nullif(f[3], '') AS state, nullif(f[4], '') AS county,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS population,
         nullif(f[6], '') AS zips,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS city_id,
         CAST(len(regexp_extract_all(coalesce(f[6], ''), '[^ ]+')) AS BIGINT) AS zip_count
  FROM split_lines
  WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, 'Source:')
    AND f[1] <> 'City' AND len(f) >= 7
)
"""

PARSED_CITY_ROWS_SQL = CITY_ROWS_SQL + """
SELECT file, line_no, city, state_abbr, state, county, population, zips, city_id FROM city_rows
"""

STATE_SUMMARY_SQL = CITY_ROWS_SQL + """
SELECT state, CAST(count(*) AS BIGINT) AS n_cities,
       CAST(coalesce(sum(population), 0) AS BIGINT) AS total_population,
       CAST(max(zip_count) AS BIGINT) AS max_zips
FROM city_rows WHERE state IS NOT NULL GROUP BY state
"""

STATE_CODE_SUMMARY_SQL = CITY_ROWS_SQL + """
SELECT state_abbr, CAST(count(*) AS BIGINT) AS n_cities,
       CAST(coalesce(sum(population), 0) AS BIGINT) AS total_population,
       CAST(max(zip_count) AS BIGINT) AS max_zips
FROM city_rows
WHERE city IS NOT NULL AND NOT contains(city, 'Source:')
  AND coalesce(regexp_full_match(state_abbr, '[A-Z]{2}'), false)
GROUP BY state_abbr
"""

BIG_COUNTIES_SQL = CITY_ROWS_SQL + """
SELECT state_abbr, county, CAST(count(*) AS BIGINT) AS n_big_cities
FROM city_rows
WHERE population >= 80000 AND state_abbr IS NOT NULL AND county IS NOT NULL
GROUP BY state_abbr, county HAVING count(*) >= 2
"""

BIG_COUNTIES_PER_STATE_SQL = CITY_ROWS_SQL + """
SELECT state_abbr, CAST(count(*) AS BIGINT) AS n_big_counties FROM (
  SELECT state_abbr, county FROM city_rows
  WHERE population >= 80000 AND state_abbr IS NOT NULL AND county IS NOT NULL
  GROUP BY state_abbr, county HAVING count(*) >= 2
) GROUP BY state_abbr
"""

ZIP_COUNT_HISTOGRAM_SQL = CITY_ROWS_SQL + """
SELECT zip_count, CAST(count(*) AS BIGINT) AS n_cities FROM city_rows GROUP BY zip_count
"""

DUPLICATE_CITY_IDS_SQL = CITY_ROWS_SQL + """
SELECT city_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT line) AS BIGINT) AS n_variants
FROM city_rows WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) >= 2
"""

CITY_FILE_QUALITY_SQL = r"""
WITH classified AS (
  SELECT file, string_split(line, chr(9)) AS f,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN starts_with(line, 'Source:') THEN 'banner'
              WHEN string_split(line, chr(9))[1] = 'City' THEN 'header'
              WHEN len(string_split(line, chr(9))) < 7 THEN 'short'
              ELSE 'row' END AS kind
  FROM city_lines
)
SELECT file, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(kind = 'blank') AS BIGINT) AS n_blank,
       CAST(count_if(kind = 'banner') AS BIGINT) AS n_banner,
       CAST(count_if(kind = 'header') AS BIGINT) AS n_header,
       CAST(count_if(kind = 'short') AS BIGINT) AS n_short,
       CAST(count_if(kind = 'row') AS BIGINT) AS n_rows,
       CAST(count_if(kind = 'row' AND NOT regexp_full_match(f[5], '[+-]?[0-9]+')) AS BIGINT) AS n_bad_population,
       CAST(count_if(kind = 'row' AND NOT regexp_full_match(f[2], '[A-Z]{2}')) AS BIGINT) AS n_bad_state_code
FROM classified GROUP BY file
"""

ZIP_CODE_DIRECTORY_SQL = CITY_ROWS_SQL + """
SELECT DISTINCT unnest(regexp_extract_all(zips, '[^ ]+')) AS zip, state_abbr, county, city FROM city_rows
WHERE city IS NOT NULL AND state_abbr IS NOT NULL AND NOT contains(city, 'Source:') AND NOT contains(state_abbr, 'http')
"""

ZIP_COUNT_DISAGREEMENTS_SQL = CITY_ROWS_SQL + """
, counted AS (
  SELECT file, line_no, zip_count AS n_codes, CAST(len(string_split(coalesce(zips, ''), ' ')) AS BIGINT) AS n_pieces,
         CAST(CASE WHEN zips IS NULL THEN 1 WHEN trim(zips, ' ') = '' THEN 0
                   ELSE len(string_split(rtrim(zips, ' '), ' ')) END AS BIGINT) AS n_trimmed
  FROM city_rows
)
SELECT file, line_no, n_codes, n_trimmed, n_pieces FROM counted WHERE NOT (n_codes = n_trimmed AND n_trimmed = n_pieces)
"""
