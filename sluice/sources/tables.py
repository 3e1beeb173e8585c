"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema means no inference pass over the files and a
stable plan: Parquet then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.lines import read_delimited

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
MONEY = T.DecimalType(18, 4)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "text_lines": _schema(("shard", S), ("line_no", L), ("line", S)),
    "stop_words": _schema(("word", S)),
    "city_lines": _schema(("file", S), ("line_no", L), ("line", S)),
    "itineraries": _schema(("itin_id", L), ("year", I), ("quarter", I), ("origin", S),
                           ("origin_state", S), ("dest", S), ("dest_state", S),
                           ("passengers", D)),
    "retail_lines": _schema(("invoice_no", S), ("stock_code", S), ("description", S),
                            ("quantity", L), ("invoice_date", S), ("unit_price", MONEY),
                            ("customer_id", S), ("country", S)),
    "order_lines": _schema(("file", S), ("invoice_no", S), ("stock_code", S),
                           ("quantity", L), ("invoice_date", S), ("customer_id", S)),
    "shoppers": _schema(("customer_id", S), ("country", S)),
    "products": _schema(("stock_code", S), ("description", S), ("unit_price", MONEY)),
    "mixed_lines": _schema(("file", S), ("line_no", L), ("line", S)),
    "social_edges": _schema(("src", L), ("dst", L)),
    "graph_lines": _schema(("graph", S), ("line_no", L), ("line", S)),
    "measurements": _schema(("reading_id", L), ("series_id", L), ("x", D), ("y", D),
                            ("k", L)),
}


# Tables that are lines of text files, with the column naming the file.
LINE_TABLES = {"text_lines": "shard", "city_lines": "file", "mixed_lines": "file",
               "graph_lines": "graph"}
# Session setting choosing how tables are stored: "parquet" (default), or
# "csv" / "tsv" for folders of delimited exports with a header line in each
# file (line tables are then plain text files).
INPUT_FORMAT_CONF = "sluice.input.format"
SEPARATORS = {"csv": ",", "tsv": "\t"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _relative_file(depth: int = 2):
    path = F.col("_metadata.file_path")
    return F.array_join(F.slice(F.split(path, "/"), -depth, depth), "/")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``root`` with its declared
    schema: ``root/name.parquet`` by default; with the session setting
    ``sluice.input.format`` = csv or tsv, the files under ``root/name/``,
    each with its header line skipped (line tables are read as text, one row
    per line, named by their file)."""
    fmt = spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(root, name))
    if fmt not in SEPARATORS:
        raise ValueError(f"unknown input format {fmt!r}")
    folder = f"{root.rstrip('/')}/{name}"
    if name in LINE_TABLES:
        raw = spark.read.option("recursiveFileLookup", True).text(folder)
        return raw.select(_relative_file().alias(LINE_TABLES[name]),
                          F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    data_fields = [f for f in schema.fields if f.name != "file"]
    raw = read_delimited(spark, folder, T.StructType(data_fields), SEPARATORS[fmt],
                         reader=spark.read.option("recursiveFileLookup", True))
    cols = [(_relative_file().alias("file") if f.name == "file" else F.col(f.name))
            for f in schema.fields]
    return raw.select(*cols)
