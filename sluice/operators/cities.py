"""City files: loading, cleaning and summaries per state and county.

City files are tab-separated with seven fields per data line: city, two-letter
state code, state name, county, population, space-separated zip codes and a
numeric city id.  Files carry a ``Source:`` banner and a header line, and may
hold blank, repeated, truncated or otherwise dirty lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.parse import is_integer_text
from sluice.functions.text import run_count, tokens
from sluice.sources.lines import lines_to_table, split_fields

CITY_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state_abbr", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("zips", T.StringType()),
    T.StructField("city_id", T.LongType()),
])
CITY_FIELDS = len(CITY_SCHEMA.fields)
BANNER_PREFIX = "Source:"
HEADER_FIRST_FIELD = "City"
STATE_CODE_PATTERN = "^[A-Z]{2}$"


def line_kind(line: Column) -> Column:
    """Class of a city-file line, tested in order: blank, banner, header,
    short (fewer than seven fields) or row."""
    fields = split_fields(line)
    return (F.when(line.rlike(r"(?U)^\s*$"), F.lit("blank"))
            .when(line.startswith(BANNER_PREFIX), F.lit("banner"))
            .when(F.get(fields, 0) == HEADER_FIRST_FIELD, F.lit("header"))
            .when(F.size(fields) < CITY_FIELDS, F.lit("short"))
            .otherwise(F.lit("row")))


def parse_city_lines(lines: DataFrame, keep: list[str] | None = None,
                     keep_line: bool = False) -> DataFrame:
    """Typed city rows from raw lines; banners, headers (wherever they occur),
    blank and short lines are dropped, fields past the seventh ignored.
    Empty fields and non-integer numbers become NULL."""
    keep = list(keep or [])
    data = lines.where(line_kind(F.col("line")) == "row")
    if keep_line:
        keep = keep + ["line"]
    return lines_to_table(data, CITY_SCHEMA, keep=keep)


def with_zip_count(cities: DataFrame, mode: str = "codes", name: str = "zip_count") -> DataFrame:
    """Add the number of zip codes as column ``name``.  ``codes`` counts the
    codes themselves, so an empty list gives 0.  ``space`` and ``space_keep``
    count the pieces between single spaces, without and with trailing empty
    ones; there an empty list is one empty piece."""
    if mode == "codes":
        return cities.withColumn(name, run_count(F.col("zips")))
    return cities.withColumn(name, F.size(tokens(F.coalesce("zips", F.lit("")), mode)).cast("bigint"))


def clean_cities(cities: DataFrame, require_state_code: bool = True) -> DataFrame:
    """Drop rows without a city or state code, rows whose city holds a banner
    marker or whose state code is a web address, and (optionally) all whose
    state code is not two upper-case letters."""
    code = F.col("state_abbr")
    cond = F.col("city").isNotNull() & ~F.col("city").contains(BANNER_PREFIX) & code.isNotNull() & ~code.contains("http")
    return cities.where(cond & code.rlike(STATE_CODE_PATTERN) if require_state_code else cond)


def _measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_cities"),
            F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("total_population"),
            F.max("zip_count").cast("bigint").alias("max_zips")]


def state_summary(cities: DataFrame) -> DataFrame:
    """Per full state name: rows, total population and longest zip list."""
    return (with_zip_count(cities.where(F.col("state").isNotNull()))
            .groupBy("state").agg(*_measures()))


def state_code_summary(cities: DataFrame, validate: bool = True) -> DataFrame:
    """The same measures per two-letter state code, after cleaning."""
    df = clean_cities(cities, require_state_code=validate) if validate else cities
    return with_zip_count(df).groupBy("state_abbr").agg(*_measures())


def big_counties(cities: DataFrame, min_population: int = 80000, min_cities: int = 2) -> DataFrame:
    """Counties, keyed with their state, with at least ``min_cities`` cities
    of at least ``min_population`` people (both bounds inclusive)."""
    return (cities
            .where((F.col("population") >= min_population)
                   & F.col("state_abbr").isNotNull() & F.col("county").isNotNull())
            .groupBy("state_abbr", "county").agg(F.count(F.lit(1)).alias("n_big_cities"))
            .where(F.col("n_big_cities") >= min_cities))


def big_counties_per_state(cities: DataFrame, min_population: int = 80000,
                           min_cities: int = 2) -> DataFrame:
    """Number of big counties per state code; states with none are absent."""
    return (big_counties(cities, min_population, min_cities)
            .groupBy("state_abbr").agg(F.count(F.lit(1)).alias("n_big_counties")))


def zip_count_histogram(cities: DataFrame) -> DataFrame:
    """How many cities list each number of zip codes."""
    return (with_zip_count(cities).groupBy("zip_count")
            .agg(F.count(F.lit(1)).alias("n_cities")))


def population_quantiles(cities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of city population per state.
    ``percentile_approx`` is a mergeable sketch, so it aggregates partially
    on each task; its rank error is at most n / ``accuracy``."""
    q = F.percentile_approx("population", [0.5, 0.9], accuracy)
    return (cities.where(F.col("state").isNotNull() & F.col("population").isNotNull())
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("state", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def duplicate_city_ids(cities_with_line: DataFrame) -> DataFrame:
    """City ids found on two or more data lines, with the number of distinct
    line texts among them.  Needs the ``line`` column (``keep_line=True``)."""
    return (cities_with_line.where(F.col("city_id").isNotNull())
            .groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("line").alias("n_variants"))
            .where(F.col("n_lines") >= 2))


def city_file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines of each class and the defects of the data rows."""
    fields = split_fields(F.col("line"))
    df = lines.select("file", line_kind(F.col("line")).alias("kind"), fields.alias("_f"))
    row = F.col("kind") == "row"

    def n(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).alias(f"n_{kind}")

    bad_pop = row & ~is_integer_text(F.get(F.col("_f"), 4))
    bad_state = row & ~F.coalesce(F.get(F.col("_f"), 1).rlike(STATE_CODE_PATTERN), F.lit(False))
    return (df.groupBy("file")
            .agg(F.count(F.lit(1)).alias("n_lines"), n("blank"), n("banner"), n("header"),
                 n("short"), F.count_if(row).alias("n_rows"),
                 F.count_if(bad_pop).alias("n_bad_population"),
                 F.count_if(bad_state).alias("n_bad_state_code")))


def zip_code_directory(cities: DataFrame) -> DataFrame:
    """Every zip code with the cities that list it, once each.  Codes stay
    text, so leading zeros are kept."""
    listed = clean_cities(cities, require_state_code=False)
    return (listed.select(F.explode(F.regexp_extract_all("zips", F.lit("[^ ]+"), 0)).alias("zip"), "state_abbr", "county", "city")
            .distinct())


def zip_count_disagreements(cities: DataFrame) -> DataFrame:
    """City rows whose number of zip codes depends on how the list is split.
    Needs the columns ``file`` and ``line_no``."""
    counted = with_zip_count(cities, "codes", "n_codes")
    counted = with_zip_count(with_zip_count(counted, "space", "n_trimmed"), "space_keep", "n_pieces")
    return (counted.where((F.col("n_codes") != F.col("n_trimmed")) | (F.col("n_trimmed") != F.col("n_pieces")))
            .select("file", "line_no", "n_codes", "n_trimmed", "n_pieces"))
