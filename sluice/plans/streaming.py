"""Streaming analyses over tables of a data folder, run to completion.

Each function streams a table from the folder (as a stream of its files),
keeps the running result in a fresh folder under the session's shared
checkpoint folder, processes everything available and returns the
published result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.session import scratch_path
from sluice.sources.tables import SCHEMAS, read_table, table_path
from sluice.streaming import jobs

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("n", T.LongType())])
AIRPORT_SCHEMA = T.StructType([T.StructField("airport", T.StringType()),
                               T.StructField("total_out", T.DoubleType()),
                               T.StructField("total_in", T.DoubleType())])
SPEND_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                             T.StructField("total_spent", T.DecimalType(38, 4))])


def _run(spark: SparkSession, agg: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    base = scratch_path(spark, name)
    result, checkpoint = f"{base}/result", f"{base}/checkpoint"
    jobs.run_aggregate(agg, result, checkpoint)
    return jobs.read_result(spark, result, schema)


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    lines = jobs.stream_table(spark, table_path(root, "text_lines"), SCHEMAS["text_lines"])
    return _run(spark, jobs.word_count_stream(lines), "word-count", WORD_COUNT_SCHEMA)


def streaming_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    rows = jobs.stream_table(spark, table_path(root, "itineraries"), SCHEMAS["itineraries"])
    return _run(spark, jobs.airport_traffic_stream(rows), "airport-traffic", AIRPORT_SCHEMA)


def streaming_spend_by_customer(spark: SparkSession, root: str) -> DataFrame:
    lines = jobs.stream_table(spark, table_path(root, "order_lines"), SCHEMAS["order_lines"])
    products = read_table(spark, root, "products")
    return _run(spark, jobs.spend_by_customer_stream(lines, products), "spend-by-customer",
                SPEND_SCHEMA)
