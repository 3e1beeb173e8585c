"""Reading the corpus tables, with any extra columns left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
