"""Customer orders: order lines priced from a product catalog and credited
to customers and their countries.

Rules shared by these analyses:

* stock codes and countries compare exactly (case and spaces matter);
* an order line pairs with every catalog row of its code, so a code listed
  twice counts twice, and lines whose code is not in the catalog drop out
  (``unpriced_order_lines`` sets them aside instead);
* for customers, a missing id matches every customer record with a missing
  id, so anonymous orders are credited rather than silently lost.

Scale: the catalog is collapsed to one row per code (the sum of its prices)
and broadcast only behind a bounded size check; order lines are reduced to
one row per customer before they meet the customer table, so a wholesale
customer holding a large share of lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.parse import invoice_timestamp
from sluice.operators.joins import with_match_key
from sluice.operators.retail import AMOUNT, money_sum
from sluice.session import written
from sluice.sinks.published import fingerprint, publish, read_published


def customers_per_country(shoppers: DataFrame) -> DataFrame:
    """Customer records (not distinct ids) per non-NULL country."""
    return (shoppers.where(F.col("country").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("n_customers")))


def _per_customer_countries(lines: DataFrame, value: str, shoppers: DataFrame,
                            match_missing: bool) -> DataFrame:
    """Sum ``value`` per customer, then pair each customer's total with every
    customer record of the same id (missing ids matching each other unless
    ``match_missing`` is false).  The totals are grouped directly on the
    join key, so the join reuses their partitioning instead of shuffling
    them again."""
    customers = shoppers.select("customer_id", "country")
    if not match_missing:
        per_customer = lines.groupBy("customer_id").agg(F.sum(value).alias(value))
        return per_customer.join(customers, "customer_id").select("country", value)
    keyed = (with_match_key(lines, "customer_id", "_l").groupBy("_l_missing", "_l_id")
             .agg(F.sum(value).alias(value)))
    people = with_match_key(customers, "customer_id", "_r")
    cond = (F.col("_l_missing") == F.col("_r_missing")) & (F.col("_l_id") == F.col("_r_id"))
    return keyed.join(people, cond).select("country", value)


def quantity_by_country(order_lines: DataFrame, shoppers: DataFrame,
                        match_missing: bool = True) -> DataFrame:
    """Units ordered per customer country.  Missing ids match each other
    (``match_missing=False`` drops anonymous lines instead)."""
    joined = _per_customer_countries(order_lines, "quantity", shoppers, match_missing)
    return (joined.where(F.col("country").isNotNull()).groupBy("country")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity")))


def priced_order_lines(order_lines: DataFrame, products: DataFrame,
                       on_missing: str = "drop") -> DataFrame:
    """Each order line with the price of every catalog row of its code.
    Lines whose code has no catalog row are dropped (``on_missing="drop"``);
    with ``"fail"`` their presence raises an error instead."""
    if on_missing not in ("drop", "fail"):
        raise ValueError(f"on_missing must be 'drop' or 'fail', not {on_missing!r}")
    if on_missing == "fail" and unpriced_order_lines(order_lines, products).limit(1).count():
        raise ValueError("order lines with stock codes missing from the catalog")
    joined = order_lines.join(products.select("stock_code", "unit_price"), "stock_code")
    return joined.select(
        "file", "invoice_no", "customer_id", "stock_code", "quantity", "unit_price",
        (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast(AMOUNT).alias("amount"))


def catalog_prices(products: DataFrame) -> DataFrame:
    """One row per stock code: the sum of its non-NULL prices (NULL when it
    has none).  Since a line pairs with every catalog row of its code,
    quantity times this sum is the line's total amount."""
    return (products.groupBy("stock_code")
            .agg(F.sum("unit_price").alias("price_sum")))


def line_amounts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose code is in the catalog, with ``amount``: quantity
    times the summed catalog prices of the code (NULL if either is NULL).

    Adaptive execution cannot split a popular code whose other side is an
    aggregate on the code, so the summed prices are stored first."""
    return (order_lines.join(written(catalog_prices(products), "prices"), "stock_code")
            .withColumn("amount", (F.col("quantity").cast("decimal(20,0)") * F.col("price_sum"))
                        .cast(AMOUNT)))


def spend_by_customer(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Total spend per customer; lines without a customer form one group."""
    return (line_amounts(order_lines, products).groupBy("customer_id")
            .agg(money_sum(F.col("amount")).alias("total_spent")))


def spend_by_country(order_lines: DataFrame, products: DataFrame,
                     shoppers: DataFrame, match_missing: bool = True) -> DataFrame:
    """Spend per customer country (NULL countries form one group), sorted by
    country with NULL first.  Missing customer ids match each other unless
    ``match_missing=False``."""
    joined = _per_customer_countries(line_amounts(order_lines, products), "amount", shoppers,
                                     match_missing)
    return (joined.groupBy("country").agg(money_sum(F.col("amount")).alias("total_spent"))
            .orderBy(F.col("country").asc_nulls_first()))


def unpriced_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose stock code has no catalog row (a row with a NULL
    price still counts as an entry)."""
    return order_lines.join(products.select("stock_code"), "stock_code", "left_anti").select(*order_lines.columns)


def late_order_lines(order_lines: DataFrame) -> DataFrame:
    """Lines delivered in a daily file dated after their invoice day."""
    file_day = F.try_to_date(
        F.nullif(F.regexp_extract("file", r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv$", 1), F.lit("")),
        "yyyy-MM-dd")
    df = order_lines.select(
        "file", "invoice_no", "stock_code",
        F.to_date(invoice_timestamp(F.col("invoice_date"))).alias("invoice_day"),
        file_day.alias("file_day"))
    return (df.withColumn("days_late", F.datediff("file_day", "invoice_day").cast("int"))
            .where(F.col("days_late") >= 1))


def with_invoice_ts(order_lines: DataFrame) -> DataFrame:
    """The order line with ``invoice_ts``, its parsed invoice date."""
    return order_lines.withColumn("invoice_ts", invoice_timestamp(F.col("invoice_date")))


OUTCOMES = ["loaded", "bad_date", "unpriced", "unknown_customer"]


def order_outcomes(order_lines: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The order lines with their invoice date as ``invoice_ts``, the summed
    catalog prices of their code as ``price_sum``, and ``outcome``, the first
    that applies: ``bad_date``; ``unpriced``, without a quantity or a price;
    ``unknown_customer``, where a missing id is known if any customer lacks
    one; ``loaded``.

    Both look-up tables are reduced to one row per key and stored, so a line
    is never multiplied, and Spark can send them to the lines or split a hot
    code or customer."""
    prices = written(catalog_prices(products).where(F.col("price_sum").isNotNull()), "prices")
    known = written(with_match_key(shoppers.select("customer_id"), "customer_id", "_r").select("_r_missing", "_r_id").distinct(), "customers")
    lines = with_match_key(with_invoice_ts(order_lines).join(prices, "stock_code", "left"), "customer_id", "_l")
    found = lines.join(known, (F.col("_l_missing") == F.col("_r_missing")) & (F.col("_l_id") == F.col("_r_id")), "left")
    outcome = (F.when(F.col("invoice_ts").isNull(), "bad_date")
               .when(F.col("quantity").isNull() | F.col("price_sum").isNull(), "unpriced")
               .when(F.col("_r_id").isNull(), "unknown_customer").otherwise("loaded"))
    return found.select(*order_lines.columns, "invoice_ts", "price_sum", outcome.alias("outcome"))


def load_order_mart(order_lines: DataFrame, products: DataFrame, shoppers: DataFrame, target: str) -> DataFrame:
    """Publish the tables ``sales``, ``quarantine`` (with the outcome of each
    line) and ``files`` under ``target`` and return the last: the lines of
    every daily file by outcome.

    All three appear together.  A run on unchanged input, also after one that
    was stopped, leaves them as they are."""
    spark = order_lines.sparkSession
    lines = written(order_outcomes(order_lines, products, shoppers), "order-outcomes")
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("price_sum")).cast(AMOUNT)
    loaded = F.col("outcome") == "loaded"
    publish({
        "sales": lines.where(loaded).withColumn("amount", amount).drop("outcome", "invoice_date", "price_sum"),
        "quarantine": lines.where(~loaded).select(*order_lines.columns, "outcome"),
        "files": lines.groupBy("file").agg(F.count("*").alias("n_lines"), *(
            F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES)),
    }, target, fingerprint(order_lines, products, shoppers))
    return read_published(spark, target, "files")
