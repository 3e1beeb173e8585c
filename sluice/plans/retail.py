"""Retail analyses bound to the ``retail_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import retail as ops
from sluice.operators.baskets import association_rules
from sluice.sources.tables import read_table


def _retail(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_lines")


def invoice_amount(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_amount(_retail(spark, root))


def invoice_quantity_amount(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_quantity_amount(_retail(spark, root))


def invoice_lines_amount(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_lines_amount(_retail(spark, root))


def invoice_totals_json_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_totals_json_lines(_retail(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_revenue(_retail(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_rfm(_retail(spark, root))


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.country_revenue(_retail(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_products_by_revenue(_retail(spark, root), k=20)


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_pair_counts(_retail(spark, root), min_invoices=10)


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_customers(_retail(spark, root))


def customer_return_rate(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_return_rate(_retail(spark, root))


def match_returns_to_purchases(spark: SparkSession, root: str) -> DataFrame:
    return ops.match_returns_to_purchases(_retail(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_cohort_retention(_retail(spark, root))


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    return association_rules(_retail(spark, root), min_support=0.02, min_confidence=0.5)


# quantity * unit_price as exact DECIMAL(38,4); NULL if either is NULL.
_VALUE = "CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,4))"
_MONEY_SUM = f"CAST(coalesce(sum({_VALUE}), 0) AS DECIMAL(38,4))"
_TS = "try_strptime(invoice_date, '%m/%d/%Y %H:%M')"

INVOICE_AMOUNT_SQL = f"""
SELECT invoice_no, {_MONEY_SUM} AS amount FROM retail_lines GROUP BY invoice_no
"""

INVOICE_QUANTITY_AMOUNT_SQL = f"""
SELECT invoice_no, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, {_MONEY_SUM} AS amount
FROM retail_lines GROUP BY invoice_no
"""

INVOICE_LINES_AMOUNT_SQL = f"""
SELECT invoice_no, CAST(count(*) AS BIGINT) AS n_lines, {_MONEY_SUM} AS amount
FROM retail_lines GROUP BY invoice_no
"""

INVOICE_TOTALS_JSON_LINES_SQL = f"""
WITH t AS (
  SELECT invoice_no, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS q, {_MONEY_SUM} AS a
  FROM retail_lines GROUP BY invoice_no
), f AS (
  SELECT invoice_no, q,
         regexp_replace(regexp_replace(CAST(a AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') AS a_text
  FROM t
)
SELECT to_json(invoice_no)::VARCHAR || chr(9) || '[' || CAST(q AS VARCHAR) || ', '
       || CASE WHEN a_text = '-0' THEN '0' ELSE a_text END || ']' AS line
FROM f
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', {_TS}) AS DATE) AS month,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_invoices,
       CAST(count(*) AS BIGINT) AS n_lines, {_MONEY_SUM} AS revenue
FROM retail_lines WHERE {_TS} IS NOT NULL GROUP BY 1
"""

CUSTOMER_RFM_SQL = f"""
WITH r AS (
  SELECT *, {_TS} AS ts FROM retail_lines WHERE customer_id IS NOT NULL AND {_TS} IS NOT NULL
), t AS (SELECT max(ts) AS latest FROM r)
SELECT customer_id,
       max(CASE WHEN NOT starts_with(invoice_no, 'C') THEN ts END) AS last_purchase,
       CAST(date_diff('day', CAST(max(CASE WHEN NOT starts_with(invoice_no, 'C') THEN ts END) AS DATE),
                      CAST((SELECT latest FROM t) AS DATE)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_invoices, {_MONEY_SUM} AS monetary
FROM r GROUP BY customer_id
"""

COUNTRY_REVENUE_SQL = f"""
SELECT country, {_MONEY_SUM} AS revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_invoices
FROM retail_lines GROUP BY country
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH p AS (SELECT stock_code, {_MONEY_SUM} AS revenue FROM retail_lines GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC) AS INTEGER) AS rank, stock_code, revenue
FROM p ORDER BY revenue DESC, stock_code ASC LIMIT 20
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE NOT starts_with(invoice_no, 'C'))
SELECT x.stock_code AS code_a, y.stock_code AS code_b, CAST(count(*) AS BIGINT) AS n_invoices
FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
GROUP BY 1, 2 HAVING count(*) >= 10
"""

CUSTOMER_RETURN_RATE_SQL = """
WITH per AS (
  SELECT customer_id,
         CAST(coalesce(sum(CASE WHEN NOT starts_with(invoice_no, 'C') AND quantity > 0 THEN quantity END), 0) AS BIGINT) AS units_bought,
         CAST(coalesce(sum(CASE WHEN starts_with(invoice_no, 'C') AND quantity < 0 THEN -quantity END), 0) AS BIGINT) AS units_returned
  FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CASE WHEN units_bought > 0 THEN units_returned / units_bought END AS return_rate FROM per
"""

MATCH_RETURNS_TO_PURCHASES_SQL = """
WITH d AS (SELECT *, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS ts, row_number() OVER () AS line
           FROM retail_lines WHERE customer_id IS NOT NULL),
m AS (
  SELECT r.line, arg_max(struct_pack(i := p.invoice_no, t := p.ts), (p.ts, p.invoice_no)) AS best
  FROM d r JOIN d p ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.ts <= r.ts
  WHERE r.invoice_no LIKE 'C%' AND p.invoice_no NOT LIKE 'C%' AND p.quantity > 0 GROUP BY r.line
)
SELECT r.invoice_no, r.customer_id, r.stock_code, r.quantity, r.ts AS return_ts, m.best.i AS purchase_invoice_no,
       m.best.t AS purchase_ts, CAST(date_diff('day', m.best.t, r.ts) AS INTEGER) AS days_between
FROM d r LEFT JOIN m USING (line) WHERE r.invoice_no LIKE 'C%' AND r.ts IS NOT NULL
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH d AS (SELECT customer_id, date_trunc('month', try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS m
           FROM retail_lines WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%'),
c AS (SELECT customer_id, min(m) AS cohort FROM d WHERE m IS NOT NULL GROUP BY customer_id),
size AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, d.m) AS INTEGER) AS months_since,
       count(DISTINCT d.customer_id) AS n_customers, count(DISTINCT d.customer_id) / any_value(size.n) AS retention
FROM d JOIN c USING (customer_id) JOIN size ON size.cohort = c.cohort WHERE d.m IS NOT NULL GROUP BY c.cohort, d.m
"""
