"""Dump folders where customer, item and order-line records share files.

Records are tab-separated lines told apart by field count: 2 fields are a
customer (id, country), 3 an item (code, description, price), 5 an order
line (invoice, code, quantity, date, customer).  Header lines (first field
``CustomerID``, ``StockCode`` or ``InvoiceNo``) and any other field count
are dropped.  One scan classifies every line; each record kind is then a
projection of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.cleaning import drop_non_data_lines
from sluice.operators.retail import AMOUNT, money_sum
from sluice.sources.lines import cast_field, lines_to_table, split_fields
from sluice.session import written

HEADER_FIRST_FIELDS = ["CustomerID", "StockCode", "InvoiceNo"]
KIND_BY_WIDTH = {2: "customer", 3: "item", 5: "order_line"}
RECORD_SCHEMAS = {
    "customer": T.StructType([T.StructField("customer_id", T.StringType()),
                              T.StructField("country", T.StringType())]),
    "item": T.StructType([T.StructField("stock_code", T.StringType()),
                          T.StructField("description", T.StringType()),
                          T.StructField("unit_price", T.DecimalType(18, 4))]),
    "order_line": T.StructType([T.StructField("invoice_no", T.StringType()),
                                T.StructField("stock_code", T.StringType()),
                                T.StructField("quantity", T.LongType()),
                                T.StructField("invoice_date", T.StringType()),
                                T.StructField("customer_id", T.StringType())]),
}


def classify_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each line with its field array ``_f`` and ``kind``: customer, item,
    order_line or dropped."""
    fields = split_fields(F.col(line_col))
    df = lines.withColumn("_f", fields)
    header = F.get(F.col("_f"), 0).isin(HEADER_FIRST_FIELDS)
    kind = F.lit("dropped")
    for width, name in sorted(KIND_BY_WIDTH.items(), reverse=True):
        kind = F.when(~header & (F.size("_f") == width), F.lit(name)).otherwise(kind)
    return df.withColumn("kind", kind)


def records_of(classified: DataFrame, kind: str) -> DataFrame:
    """The typed table of one record kind from classified lines."""
    schema = RECORD_SCHEMAS[kind]
    return (classified.where(F.col("kind") == kind)
            .select(*[cast_field(F.get(F.col("_f"), i), f.dataType).alias(f.name)
                      for i, f in enumerate(schema.fields)]))


def split_mixed_records(lines: DataFrame) -> dict[str, DataFrame]:
    """The three typed tables of a mixed dump."""
    classified = classify_records(lines)
    return {kind: records_of(classified, kind) for kind in RECORD_SCHEMAS}


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """The order lines of dump files with ``file`` and ``line_no``.  Unlike
    in :func:`split_mixed_records`, a line with surplus fields stays, and its
    customer id holds the rest of the line."""
    data = drop_non_data_lines(lines, prefixes=("InvoiceNo\tStockCode",), drop_blank=False)
    return lines_to_table(data, RECORD_SCHEMAS["order_line"], keep=["file", "line_no"], fold_surplus=True)


def record_kind_counts(lines: DataFrame) -> DataFrame:
    """Lines per record kind, headers and other dropped lines as 'dropped'."""
    return (classify_records(lines).groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def dump_spend_by_customer(lines: DataFrame) -> DataFrame:
    """Spend per customer, pricing the dump's order lines with its own item
    records (distinct code and price pairs with a price).  The summed prices
    are stored first, so that Spark can split a popular code."""
    classified = classify_records(lines)
    items = (records_of(classified, "item").where(F.col("unit_price").isNotNull())
             .select("stock_code", "unit_price").distinct())
    prices = written(items.groupBy("stock_code").agg(F.sum("unit_price").alias("price_sum")), "prices")
    orders = records_of(classified, "order_line")
    priced = orders.join(prices, "stock_code").withColumn(
        "amount", (F.col("quantity").cast("decimal(20,0)") * F.col("price_sum")).cast(AMOUNT))
    return priced.groupBy("customer_id").agg(money_sum(F.col("amount")).alias("total_spent"))
