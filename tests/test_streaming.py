import os
import tempfile

from pyspark.sql import functions as F

from sluice.operators import flights, orders, text
from sluice.sources.tables import SCHEMAS, read_table
from sluice.streaming import jobs
from tests.oracle import rows_of_spark


def split_table(spark, root, name, parts, folder):
    """Write a table as ``parts`` Parquet files, the first half into
    ``folder/a`` and the rest into ``folder/b``."""
    df = read_table(spark, root, name).withColumn("_part", F.abs(F.xxhash64(*read_table(spark, root, name).columns)) % parts)
    for p in range(parts):
        sub = "a" if p < parts // 2 else "b"
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/{sub}/p{p}")


def move_all(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in sorted(os.listdir(src)):
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


def run_in_two_stops(spark, root, table, make_agg, schema_cols):
    work = tempfile.mkdtemp(prefix="run-stream-")
    split_table(spark, root, table, 6, f"{work}/staged")
    landing = f"{work}/landing"
    result, checkpoint = f"{work}/result", f"{work}/checkpoint"
    move_all(f"{work}/staged/a", landing)

    def run():
        stream = jobs.stream_table(spark, landing, SCHEMAS[table], max_files_per_trigger=1)
        jobs.run_aggregate(make_agg(stream), result, checkpoint)

    run()
    schema = make_agg(read_table(spark, root, table)).schema
    first = jobs.read_result(spark, result, schema)
    n = first.count()
    run()  # a restart with no new files changes nothing
    assert jobs.read_result(spark, result, schema).count() == n
    move_all(f"{work}/staged/b", landing)
    run()
    assert first.count() == n  # a reader of the earlier result is not disturbed
    os.makedirs(f"{result}/999999999999-unfinished")
    return jobs.read_result(spark, result, schema).select(*schema_cols)


def test_streaming_word_count_survives_restarts(spark, sf001):
    got = run_in_two_stops(spark, sf001, "text_lines", jobs.word_count_stream, ["word", "n"])
    want = text.word_count(read_table(spark, sf001, "text_lines"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_streaming_airport_traffic_equals_batch(spark, sf001):
    got = run_in_two_stops(spark, sf001, "itineraries", jobs.airport_traffic_stream,
                           ["airport", "total_out", "total_in"])
    want = flights.airport_imbalance(read_table(spark, sf001, "itineraries"), 0)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_streaming_spend_by_customer_equals_batch(spark, sf001):
    products = read_table(spark, sf001, "products")
    got = run_in_two_stops(spark, sf001, "order_lines",
                           lambda s: jobs.spend_by_customer_stream(s, products),
                           ["customer_id", "total_spent"])
    want = orders.spend_by_customer(read_table(spark, sf001, "order_lines"), products)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_order_file_ingest_is_exactly_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-ingest-")
    lines = read_table(spark, sf001, "order_lines")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    landing, target, checkpoint = f"{work}/landing", f"{work}/target", f"{work}/checkpoint"
    os.makedirs(f"{landing}/orders")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file, []).append(r)

    def cell(v):
        return "" if v is None else str(v)

    def deliver(names):
        for name in names:
            with open(f"{landing}/{name}", "w") as fh:
                fh.write("InvoiceNo\tStockCode\tQuantity\tInvoiceDate\tCustomerID\n")
                for r in by_file[name]:
                    fh.write("\t".join(cell(v) for v in (r.invoice_no, r.stock_code, r.quantity,
                                                        r.invoice_date, r.customer_id)) + "\n")

    half = len(files) // 2
    deliver(files[:half])
    jobs.ingest_order_files(spark, landing, target, checkpoint, max_files_per_trigger=50)
    jobs.ingest_order_files(spark, landing, target, checkpoint)
    deliver(files[half:])
    jobs.ingest_order_files(spark, landing, target, checkpoint, max_files_per_trigger=50)
    got = spark.read.parquet(target)
    assert got.columns == ["file", "invoice_no", "stock_code", "quantity", "invoice_date",
                           "customer_id", "invoice_ts"]
    want = orders.with_invoice_ts(lines)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
