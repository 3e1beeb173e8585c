"""Retail invoice lines: invoice totals, revenue over time and per country,
customer value, product rankings and basket pairs.

Money is exact: quantity (BIGINT) times unit price (DECIMAL(18,4)) is a
DECIMAL(38,4), and sums of it stay exact whatever the partitioning.  A line
whose quantity or price is NULL adds nothing.  Invoice numbers starting with
``C`` are cancellations and are their own invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.parse import invoice_timestamp, json_string, money_text
from sluice.operators.asof import with_latest
from sluice.operators.sketches import distinct_count

AMOUNT = "decimal(38,4)"


def line_value() -> Column:
    """quantity * unit_price, exact; NULL when either is NULL."""
    return (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(AMOUNT)


def money_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0).cast(AMOUNT)).cast(AMOUNT)


def invoice_amount(retail: DataFrame) -> DataFrame:
    """Amount of every invoice."""
    return retail.groupBy("invoice_no").agg(money_sum(line_value()).alias("amount"))


def invoice_quantity_amount(retail: DataFrame) -> DataFrame:
    """Units and amount per invoice."""
    return (retail.groupBy("invoice_no")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
                 money_sum(line_value()).alias("amount")))


def invoice_lines_amount(retail: DataFrame) -> DataFrame:
    """Line count (not units) and amount per invoice."""
    return (retail.groupBy("invoice_no")
            .agg(F.count(F.lit(1)).alias("n_lines"), money_sum(line_value()).alias("amount")))


def keyed_json_line(key: Column, values: list[Column]) -> Column:
    """JSON key, a tab, and a JSON array of the values (``[12, 22.2]``)."""
    return F.concat(json_string(key), F.lit("\t["), F.concat_ws(", ", *values), F.lit("]"))


def invoice_totals_json_lines(retail: DataFrame) -> DataFrame:
    """The keyed JSON export lines of units and amount per invoice."""
    totals = invoice_quantity_amount(retail)
    return totals.select(keyed_json_line(
        F.col("invoice_no"),
        [F.col("total_quantity").cast("string"), money_text(F.col("amount"))]).alias("line"))


def with_invoice_ts(retail: DataFrame) -> DataFrame:
    return retail.withColumn("invoice_ts", invoice_timestamp(F.col("invoice_date")))


def monthly_revenue(retail: DataFrame) -> DataFrame:
    """Invoices, lines and revenue per calendar month of the invoice date."""
    df = with_invoice_ts(retail).where(F.col("invoice_ts").isNotNull())
    return (df.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month"))
            .agg(F.count_distinct("invoice_no").alias("n_invoices"),
                 F.count(F.lit(1)).alias("n_lines"),
                 money_sum(line_value()).alias("revenue")))


def customer_rfm(retail: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per identified customer.

    The anchor day T, the latest invoice date of the table, is a scalar
    subquery: Spark computes it once and inlines it, with no join."""
    df = (with_invoice_ts(retail)
          .where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()))
    latest = df.select(F.max("invoice_ts")).scalar()
    purchase_ts = F.when(~F.col("invoice_no").startswith("C"), F.col("invoice_ts"))
    per_customer = (df.groupBy("customer_id")
                    .agg(F.max(purchase_ts).alias("last_purchase"),
                         F.count_distinct("invoice_no").alias("n_invoices"),
                         money_sum(line_value()).alias("monetary")))
    return per_customer.select(
        "customer_id", "last_purchase",
        F.datediff(F.to_date(latest), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "n_invoices", "monetary")


def country_revenue(retail: DataFrame) -> DataFrame:
    """Revenue, distinct identified customers and distinct invoices per country."""
    return (retail.groupBy("country")
            .agg(money_sum(line_value()).alias("revenue"),
                 F.count_distinct("customer_id").alias("n_customers"),
                 F.count_distinct("invoice_no").alias("n_invoices")))


def top_products_by_revenue(retail: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the highest revenue.  ``orderBy + limit``
    runs as a per-task top-k merged on one task, so only k rows per task move."""
    per_code = retail.groupBy("stock_code").agg(money_sum(line_value()).alias("revenue"))
    top = per_code.orderBy(F.col("revenue").desc(), F.col("stock_code").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("stock_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stock_code", "revenue")


def product_pair_counts(retail: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Pairs of stock codes bought together on at least ``min_invoices``
    non-cancelled invoices.

    A pair can only reach the threshold if both codes do on their own, so
    codes below it are removed before pairing (the a-priori rule).  Baskets
    are first reduced to distinct (invoice, code) rows; the pairing is a
    self-join on the invoice with ``code_a < code_b``, and pair counts are
    combined on each task before the shuffle."""
    baskets = (retail.where(~F.col("invoice_no").startswith("C"))
               .select("invoice_no", "stock_code").distinct())
    frequent = (baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_invoices).select("stock_code"))
    kept = baskets.join(frequent, "stock_code", "left_semi")
    a = kept.select("invoice_no", F.col("stock_code").alias("code_a"))
    b = kept.select("invoice_no", F.col("stock_code").alias("code_b"))
    pairs = a.join(b, "invoice_no").where(F.col("code_a") < F.col("code_b"))
    return (pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_invoices"))
            .where(F.col("n_invoices") >= min_invoices))


def approx_distinct_customers(retail: DataFrame) -> DataFrame:
    """Distinct identified customers per country (NULL country is a group),
    from mergeable sketches of fixed size."""
    return distinct_count(retail, ["country"], "customer_id", "n_customers_est")


def customer_return_rate(retail: DataFrame) -> DataFrame:
    """Per identified customer: units bought on ordinary invoices, units
    returned on cancellation invoices, and the returned share of bought
    units (NULL when nothing was bought)."""
    cancel = F.col("invoice_no").startswith("C")
    q = F.col("quantity")
    per = (retail.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.coalesce(F.sum(F.when(~cancel & (q > 0), q)), F.lit(0)).cast("bigint").alias("units_bought"),
                F.coalesce(F.sum(F.when(cancel & (q < 0), -q)), F.lit(0)).cast("bigint").alias("units_returned")))
    return per.withColumn(
        "return_rate",
        F.when(F.col("units_bought") > 0, F.col("units_returned") / F.col("units_bought")).cast("double"))


def match_returns_to_purchases(retail: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every returned line with the customer's latest purchase of the same
    code at or before it; of several at the same time the one with the
    greatest invoice number.

    Lines of cancellations are returns, others with a positive quantity are
    purchases.  Lines without a customer or a valid date are left out, and
    repeated returns stay.  One purchase may match several returns."""
    cancel = F.col("invoice_no").startswith("C")
    lines = (with_invoice_ts(retail).where("customer_id is not null and stock_code is not null and invoice_ts is not null")
             .where(cancel | (F.col("quantity") > 0))
             .select("invoice_no", "customer_id", "stock_code", "quantity", "invoice_ts", cancel.alias("returned")))
    purchase = F.when(~F.col("returned"), F.struct("invoice_no", "invoice_ts"))
    matched = with_latest(lines, ["customer_id", "stock_code"], ["invoice_ts", "returned", "invoice_no"], purchase, "purchase", blocks)
    return matched.where("returned").select(
        "invoice_no", "customer_id", "stock_code", "quantity", F.col("invoice_ts").alias("return_ts"),
        F.col("purchase.invoice_no").alias("purchase_invoice_no"), F.col("purchase.invoice_ts").alias("purchase_ts"),
        F.datediff(F.to_date("invoice_ts"), F.to_date("purchase.invoice_ts")).alias("days_between"))


def customer_cohort_retention(retail: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: how many of the
    cohort's customers bought again, and their share of the cohort.

    Lines are reduced to one row per customer and active month before any
    customer's months meet, so a wholesaler costs no more than others."""
    month = F.to_date(F.trunc(F.to_date("invoice_ts"), "month"))
    active = (with_invoice_ts(retail).where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
                                            & ~F.col("invoice_no").startswith("C"))
              .select("customer_id", month.alias("month")).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("n_customers"))
    # All of a cohort are active in month 0.
    whole = F.first("n_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("retention", F.col("n_customers") / whole)
