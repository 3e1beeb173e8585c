"""Output writers.  Every writer is a single distributed write: rows are
formatted into text by Spark expressions on the executors and written as
part files, never gathered on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.parse import json_string, money_text


# For writing and for reading back: spaces at either end belong to the text.
CSV_OPTIONS = {"header": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated part files without a header, replacing earlier output.
    A NULL is an empty field and an empty text a pair of quotes; Spark's reader
    tells them apart with a ``nullValue`` other than the empty text."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def _text(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, T.DecimalType):
        return money_text(c)
    return c.cast("string")


def _json(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, T.StringType):
        return F.coalesce(json_string(c), F.lit("null"))
    if isinstance(dt, T.DecimalType):
        return F.coalesce(money_text(c), F.lit("null"))
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return (F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit("null"))
                .otherwise(c.cast("string")))
    return F.coalesce(c.cast("string"), F.lit("null"))


def tuple_lines(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``(key,value)`` lines, or ``(key,(v1,v2))`` for several values."""
    vals = [_text(df, v) for v in values]
    inner = vals[0] if len(vals) == 1 else F.concat(F.lit("("), F.concat_ws(",", *vals), F.lit(")"))
    return df.select(F.concat(F.lit("("), F.coalesce(_text(df, key), F.lit("None")), F.lit(","),
                              inner, F.lit(")")).alias("value"))


def write_tuple_text(df: DataFrame, path: str, key: str, values: list[str],
                     overwrite: bool = False) -> None:
    """Text lines ``(key,value)``.  By default an existing output folder is
    an error, so earlier results are never replaced by accident."""
    tuple_lines(df, key, values).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def keyed_json_lines(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """JSON key, a tab and the JSON value: a scalar for one value column, an
    array ``[v1, v2]`` for several."""
    vals = [_json(df, v) for v in values]
    value = vals[0] if len(vals) == 1 else F.concat(F.lit("["), F.concat_ws(", ", *vals), F.lit("]"))
    return df.select(F.col(key), F.concat(_json(df, key), F.lit("\t"), value).alias("value"))


def write_keyed_json(df: DataFrame, path: str, key: str, values: list[str],
                     partitions: int = 4) -> None:
    """Keyed JSON lines spread over ``partitions`` files by a hash of the
    key, so all lines of one key land in one file; replaces earlier output."""
    lines = keyed_json_lines(df, key, values)
    lines.repartition(partitions, key).select("value").write.mode("overwrite").text(path)
