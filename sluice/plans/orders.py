"""Order analyses bound to the ``order_lines``, ``products``, ``shoppers``
and ``mixed_lines`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import mixed
from sluice.operators import orders as ops
from sluice.session import scratch_path
from sluice.sources.tables import read_table


def customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    return ops.customers_per_country(read_table(spark, root, "shoppers"))


def quantity_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ops.quantity_by_country(read_table(spark, root, "order_lines"),
                                   read_table(spark, root, "shoppers"))


def priced_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.priced_order_lines(read_table(spark, root, "order_lines"),
                                  read_table(spark, root, "products"))


def spend_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return ops.spend_by_customer(read_table(spark, root, "order_lines"),
                                 read_table(spark, root, "products"))


def spend_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ops.spend_by_country(read_table(spark, root, "order_lines"),
                                read_table(spark, root, "products"),
                                read_table(spark, root, "shoppers"))


def unpriced_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.unpriced_order_lines(read_table(spark, root, "order_lines"),
                                    read_table(spark, root, "products"))


def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_order_lines(read_table(spark, root, "order_lines"))


def split_mixed_records(spark: SparkSession, root: str) -> DataFrame:
    return mixed.record_kind_counts(read_table(spark, root, "mixed_lines"))


def parse_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return mixed.parse_order_lines(read_table(spark, root, "mixed_lines"))


def mixed_dump_spend_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return mixed.dump_spend_by_customer(read_table(spark, root, "mixed_lines"))


def order_mart_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads into a new folder of the session's shared storage."""
    return ops.load_order_mart(read_table(spark, root, "order_lines"), read_table(spark, root, "products"),
                               read_table(spark, root, "shoppers"), scratch_path(spark, "order-mart"))


_AMOUNT = "CAST(CAST(o.quantity AS DECIMAL(20,0)) * p.unit_price AS DECIMAL(38,4))"

CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS n_customers FROM shoppers
WHERE country IS NOT NULL GROUP BY country
"""

QUANTITY_BY_COUNTRY_SQL = """
SELECT s.country, CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS total_quantity
FROM order_lines o JOIN shoppers s ON o.customer_id IS NOT DISTINCT FROM s.customer_id
WHERE s.country IS NOT NULL GROUP BY s.country
"""

PRICED_ORDER_LINES_SQL = f"""
SELECT o.file, o.invoice_no, o.customer_id, o.stock_code, o.quantity, p.unit_price, {_AMOUNT} AS amount
FROM order_lines o JOIN products p ON o.stock_code = p.stock_code
"""

SPEND_BY_CUSTOMER_SQL = f"""
SELECT o.customer_id, CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(38,4)) AS total_spent
FROM order_lines o JOIN products p ON o.stock_code = p.stock_code GROUP BY o.customer_id
"""

SPEND_BY_COUNTRY_SQL = f"""
SELECT s.country, CAST(coalesce(sum({_AMOUNT}), 0) AS DECIMAL(38,4)) AS total_spent
FROM order_lines o JOIN products p ON o.stock_code = p.stock_code
JOIN shoppers s ON o.customer_id IS NOT DISTINCT FROM s.customer_id
GROUP BY s.country ORDER BY s.country ASC NULLS FIRST
"""

UNPRICED_ORDER_LINES_SQL = """
SELECT * FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.stock_code = o.stock_code)
"""

LATE_ORDER_LINES_SQL = """
WITH d AS (
  SELECT file, invoice_no, stock_code,
         CAST(try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS invoice_day,
         CAST(try_strptime(nullif(regexp_extract(file, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\\.tsv$', 1), ''),
                           '%Y-%m-%d') AS DATE) AS file_day
  FROM order_lines
)
SELECT file, invoice_no, stock_code, invoice_day, file_day,
       CAST(date_diff('day', invoice_day, file_day) AS INTEGER) AS days_late
FROM d WHERE date_diff('day', invoice_day, file_day) >= 1
"""

# Mixed dump lines split into fields and classified by field count.
MIXED_RECORDS_SQL = """
WITH s AS (SELECT string_split(line, chr(9)) AS f FROM mixed_lines),
c AS (
  SELECT f, CASE WHEN f[1] IN ('CustomerID', 'StockCode', 'InvoiceNo') THEN 'dropped'
                 WHEN len(f) = 2 THEN 'customer' WHEN len(f) = 3 THEN 'item'
                 WHEN len(f) = 5 THEN 'order_line' ELSE 'dropped' END AS kind
  FROM s
)
"""

SPLIT_MIXED_RECORDS_SQL = MIXED_RECORDS_SQL + """
SELECT kind, CAST(count(*) AS BIGINT) AS n_rows FROM c GROUP BY kind
"""

MIXED_DUMP_SPEND_BY_CUSTOMER_SQL = MIXED_RECORDS_SQL + """
, items AS (
  SELECT DISTINCT nullif(f[1], '') AS stock_code,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(f[3] AS DECIMAL(18,4)) END AS price
  FROM c WHERE kind = 'item'
), lines AS (
  SELECT nullif(f[2], '') AS stock_code,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS quantity,
         nullif(f[5], '') AS customer_id
  FROM c WHERE kind = 'order_line'
)
SELECT l.customer_id,
       CAST(coalesce(sum(CAST(CAST(l.quantity AS DECIMAL(20,0)) * i.price AS DECIMAL(38,4))), 0) AS DECIMAL(38,4)) AS total_spent
FROM lines l JOIN items i ON l.stock_code = i.stock_code AND i.price IS NOT NULL
GROUP BY l.customer_id
"""

ORDER_MART_LOAD_SQL = """
WITH o AS (
  SELECT file, CASE
    WHEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NULL THEN 'bad_date'
    WHEN quantity IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.stock_code = l.stock_code AND p.unit_price IS NOT NULL)
      THEN 'unpriced'
    WHEN NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id IS NOT DISTINCT FROM l.customer_id) THEN 'unknown_customer'
    ELSE 'loaded' END AS outcome
  FROM order_lines l
)
SELECT file, count(*) AS n_lines, count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome = 'bad_date') AS n_bad_date, count(*) FILTER (outcome = 'unpriced') AS n_unpriced,
       count(*) FILTER (outcome = 'unknown_customer') AS n_unknown_customer
FROM o GROUP BY file
"""

PARSE_ORDER_LINES_SQL = """
WITH s AS (SELECT file, line_no, line, string_split(line, chr(9)) AS f FROM mixed_lines)
SELECT file, line_no, nullif(f[1], '') AS invoice_no, nullif(f[2], '') AS stock_code,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS quantity,
       nullif(f[4], '') AS invoice_date, nullif(array_to_string(f[5:], chr(9)), '') AS customer_id
FROM s WHERE len(f) >= 5 AND NOT starts_with(line, 'InvoiceNo' || chr(9) || 'StockCode')
"""
