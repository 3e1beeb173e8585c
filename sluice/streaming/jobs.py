"""Streaming jobs over tables that grow by appended files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.parse import invoice_timestamp
from sluice.operators import flights, orders, text
from sluice.sources.lines import read_delimited

ORDER_FILE_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
])


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path):
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p = hadoop_path(spark, path)
    fs = file_system(spark, p)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of appended files.  A folder is read
    as it grows; a single file is matched through a one-file glob."""
    if not is_directory(spark, path):
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_aggregate(agg: DataFrame, result_path: str, checkpoint_path: str,
                  available_now: bool = True, processing_time: str | None = None):
    """Run a streaming aggregate; every batch publishes the complete current
    result as a new table under ``result_path``, which :func:`read_result`
    finds once it is whole.  The result is a pure function of the checkpointed
    state, so a replayed batch publishes the same rows.  Of the tables that
    this run has written, the last two stay, for readers that have started on
    the older one.  With ``available_now`` the call returns once every file present
    at start has been processed; otherwise it returns the running query."""
    spark, published = agg.sparkSession, []

    def publish(batch: DataFrame, batch_id: int) -> None:
        published.append(f"{result_path}/{batch_id:012d}-{uuid.uuid4().hex}")
        batch.write.parquet(published[-1])
        if len(published) > 2:
            old = hadoop_path(spark, published.pop(0))
            file_system(spark, old).delete(old, True)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running occurrences of every word of a stream of text lines."""
    return text.word_count(lines)


def airport_traffic_stream(itineraries: DataFrame) -> DataFrame:
    """Running departing and arriving passengers per airport."""
    return flights.airport_totals(itineraries)


def spend_by_customer_stream(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running spend per customer: each streamed order line is priced by a
    join with the static catalog (collapsed to one row per code)."""
    prices = orders.catalog_prices(products)
    priced = order_lines.join(prices, "stock_code").withColumn(
        "amount", (F.col("quantity").cast("decimal(20,0)") * F.col("price_sum")).cast("decimal(38,4)"))
    return (priced.groupBy("customer_id")
            .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,4)"))
                 .cast("decimal(38,4)").alias("total_spent")))


def read_result(spark: SparkSession, result_path: str, schema: T.StructType) -> DataFrame:
    """The latest result that is published in full; empty before the first."""
    whole = file_system(spark, hadoop_path(spark, result_path)).globStatus(hadoop_path(spark, f"{result_path}/*/_SUCCESS"))
    if not whole:
        return spark.createDataFrame([], schema)
    latest = max((done.getPath().getParent() for done in whole), key=lambda table: table.getName())
    return spark.read.schema(schema).parquet(latest.toString())


def order_files_stream(spark: SparkSession, landing: str, pattern: str = "orders/*.tsv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """New daily order files under ``landing`` as a stream of typed rows:
    tab-separated with a header line each, read with a declared schema.
    ``file`` is the path relative to ``landing``; ``invoice_ts`` is the
    parsed invoice date (NULL when it does not parse)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = read_delimited(spark, f"{landing.rstrip('/')}/{pattern}", ORDER_FILE_SCHEMA, reader=reader)
    depth = pattern.count("/") + 1
    path = F.col("_metadata.file_path")
    rel = F.array_join(F.slice(F.split(path, "/"), -depth, depth), "/")
    return raw.select(rel.alias("file"), "invoice_no", "stock_code", "quantity", "invoice_date",
                      "customer_id", invoice_timestamp(F.col("invoice_date")).alias("invoice_ts"))


def ingest_order_files(spark: SparkSession, landing: str, target: str, checkpoint_path: str,
                       pattern: str = "orders/*.tsv", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Append every new daily file under ``landing`` to the Parquet table
    ``target`` exactly once.  The file source logs the files of each batch in
    the checkpoint and the file sink commits each batch atomically in the
    table's metadata log, so restarts neither skip nor repeat a file and
    readers never see a half-written batch."""
    stream = order_files_stream(spark, landing, pattern, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start()
