"""Raw-line sources and the parsers that turn delimited lines into tables.

The inputs of the text, city, order and graph jobs arrive as lines of
delimited text.  ``read_lines`` and ``read_delimited`` scan files;
``lines_to_table`` splits lines already loaded (for example the ``line``
column of a Parquet table) without any quoting rules, gates on the field
count and casts fields by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.parse import blank_to_null, strict_decimal, strict_long
from sluice.functions.text import space_tokens


def read_lines(spark: SparkSession, paths: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per line of a file, folder or glob; blank lines are kept.
    With ``with_file`` the source file name is added as column ``file``."""
    df = spark.read.text(paths)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    else:
        df = df.select(F.col("value").alias("line"))
    return df


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   sep: str = "\t", header: bool = True, quote: str = "", reader=None) -> DataFrame:
    """Schema-first scan of delimited files.  Each file's header line is
    skipped; a field that does not fit its type becomes NULL.  Quoting is off
    by default, as in plain tab-separated exports.  ``reader`` replaces
    ``spark.read``, for further options or to read the files as a stream."""
    return ((reader or spark.read).schema(schema)
            .option("sep", sep).option("header", header).option("quote", quote)
            .option("mode", "PERMISSIVE").csv(paths))


def split_fields(line: Column, sep: str = "\t", limit: int = -1) -> Column:
    """Every field between separators, trailing empty fields included.  With
    a positive ``limit`` the last of that many fields holds the whole rest."""
    return F.split(line, _regex_quote(sep), limit)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in sep)


def cast_field(field: Column, data_type: T.DataType) -> Column:
    """Cast one text field: empty -> NULL, unparseable number -> NULL."""
    field = blank_to_null(field)
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return strict_long(field).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return strict_decimal(field, data_type.precision, data_type.scale)
    if isinstance(data_type, T.StringType):
        return field
    return field.try_cast(data_type)


def lines_to_table(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                   sep: str = "\t", min_fields: int | None = None,
                   max_fields: int | None = None, keep: list[str] | None = None,
                   on_error: str = "null", fold_surplus: bool = False) -> DataFrame:
    """Split ``line_col`` at every ``sep`` and cast fields by position.

    Lines with fewer than ``min_fields`` (default: the schema width) or more
    than ``max_fields`` fields are dropped; fields beyond the schema are
    ignored or, with ``fold_surplus``, stay in the last column with their
    separators.  ``keep`` columns of the input are carried in front.  A
    non-empty field that does not fit its type becomes NULL
    (``on_error="null"``), drops its line (``"drop"``) or fails the job
    (``"fail"``)."""
    if on_error not in ("null", "drop", "fail"):
        raise ValueError(f"on_error must be 'null', 'drop' or 'fail', not {on_error!r}")
    keep = keep or []
    min_fields = len(schema.fields) if min_fields is None else min_fields
    fields = split_fields(F.col(line_col), sep, len(schema.fields) if fold_surplus else -1)
    df = lines.select(*keep, fields.alias("_f"))
    cond = F.size("_f") >= min_fields
    if max_fields is not None:
        cond = cond & (F.size("_f") <= max_fields)
    df = df.where(cond)
    raw = [F.get(F.col("_f"), i) for i in range(len(schema.fields))]
    cols = [cast_field(r, f.dataType).alias(f.name) for r, f in zip(raw, schema.fields)]
    bad = [(r.isNotNull() & (r != "") & cast_field(r, f.dataType).isNull())
           for r, f in zip(raw, schema.fields) if not isinstance(f.dataType, T.StringType)]
    if bad and on_error != "null":
        any_bad = bad[0]
        for b in bad[1:]:
            any_bad = any_bad | b
        if on_error == "drop":
            df = df.where(~any_bad)
        else:
            # A filter is never pruned, so every line is checked.
            df = df.where(F.when(any_bad, F.raise_error(
                F.concat(F.lit("unparseable field in line: "), F.concat_ws(sep, "_f")))).isNull())
    return df.select(*keep, *cols)


def graph_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each line of a graph file as ``nodes``: the ids between single
    spaces, trailing empty pieces removed (an adjacency row or an edge).
    ``keep`` columns of the input are carried in front."""
    return lines.select(*(keep or []), space_tokens(F.col("line")).alias("nodes"))


def graph_edges(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Edges ``(src, dst)`` from the first two ids of each graph-file line;
    further ids are ignored and an endpoint that a line lacks is NULL."""
    return graph_rows(lines, keep).select(
        *(keep or []), F.get(F.col("nodes"), 0).alias("src"), F.get(F.col("nodes"), 1).alias("dst"))
