import decimal
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.functions.parse import invoice_timestamp
from sluice.plans import orders as oplans
from sluice.plans import retail as rplans
from sluice.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    (rplans.invoice_amount, rplans.INVOICE_AMOUNT_SQL),
    (rplans.invoice_quantity_amount, rplans.INVOICE_QUANTITY_AMOUNT_SQL),
    (rplans.invoice_lines_amount, rplans.INVOICE_LINES_AMOUNT_SQL),
    (rplans.invoice_totals_json_lines, rplans.INVOICE_TOTALS_JSON_LINES_SQL),
    (rplans.monthly_revenue, rplans.MONTHLY_REVENUE_SQL),
    (rplans.customer_rfm, rplans.CUSTOMER_RFM_SQL),
    (rplans.country_revenue, rplans.COUNTRY_REVENUE_SQL),
    (rplans.top_products_by_revenue, rplans.TOP_PRODUCTS_BY_REVENUE_SQL),
    (rplans.product_pair_counts, rplans.PRODUCT_PAIR_COUNTS_SQL),
    (rplans.customer_return_rate, rplans.CUSTOMER_RETURN_RATE_SQL),
    (rplans.match_returns_to_purchases, rplans.MATCH_RETURNS_TO_PURCHASES_SQL),
    (rplans.customer_cohort_retention, rplans.CUSTOMER_COHORT_RETENTION_SQL),
    (oplans.customers_per_country, oplans.CUSTOMERS_PER_COUNTRY_SQL),
    (oplans.quantity_by_country, oplans.QUANTITY_BY_COUNTRY_SQL),
    (oplans.priced_order_lines, oplans.PRICED_ORDER_LINES_SQL),
    (oplans.spend_by_customer, oplans.SPEND_BY_CUSTOMER_SQL),
    (oplans.spend_by_country, oplans.SPEND_BY_COUNTRY_SQL),
    (oplans.unpriced_order_lines, oplans.UNPRICED_ORDER_LINES_SQL),
    (oplans.order_mart_load, oplans.ORDER_MART_LOAD_SQL),
    (oplans.late_order_lines, oplans.LATE_ORDER_LINES_SQL),
    (oplans.parse_order_lines, oplans.PARSE_ORDER_LINES_SQL),
    (oplans.split_mixed_records, oplans.SPLIT_MIXED_RECORDS_SQL),
    (oplans.mixed_dump_spend_by_customer, oplans.MIXED_DUMP_SPEND_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retail_and_order_queries_match_sql(spark, data_root, plan, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(plan(spark, root), duck(root), sql)


def test_priced_order_lines_can_refuse_unpriced_lines(spark, sf001):
    from sluice.operators import orders
    from sluice.sources.tables import read_table
    lines, products = read_table(spark, sf001, "order_lines"), read_table(spark, sf001, "products")
    with pytest.raises(ValueError):
        orders.priced_order_lines(lines, products, on_missing="fail")
    priced = lines.join(products.select("stock_code"), "stock_code", "left_semi")
    assert orders.priced_order_lines(priced, products, on_missing="fail").count() > 0


def random_shop(seed):
    """Invented customers, catalog and order lines with unknown codes, people
    without an id and codes listed at two prices."""
    rng = random.Random(seed)
    people = [(f"p{k}", rng.choice(["Aquila", "Borea", "Cetus", None])) for k in range(12)] + [(None, "Dorado"), ("p3", "Borea")]
    catalog = [(f"k{k % 9}", None, decimal.Decimal(rng.randint(1, 9999)) / 100) for k in range(11)]
    lines = [("f", f"n{rng.randint(1, 9)}", f"k{rng.randint(0, 11)}", rng.randint(-2, 6), "5/17/2021 14:05",
              rng.choice([None, *(f"p{k}" for k in range(15))])) for _ in range(80)]
    return people, catalog, lines


@pytest.mark.parametrize("match_missing", [True, False])
def test_spend_and_units_equal_nested_loops(spark, match_missing):
    from sluice.operators import orders
    people, catalog, lines = random_shop(17)
    shoppers = spark.createDataFrame(people, SCHEMAS["shoppers"])
    products = spark.createDataFrame(catalog, SCHEMAS["products"])
    order_lines = spark.createDataFrame(lines, SCHEMAS["order_lines"])
    spend, units, by_customer = {}, Counter(), {}
    for _, _, code, quantity, _, customer in lines:
        amount = sum((quantity * price for c, _, price in catalog if c == code), decimal.Decimal(0))
        priced = any(c == code for c, _, _ in catalog)
        if priced:
            by_customer[customer] = by_customer.get(customer, 0) + amount
        for person, country in people:
            if person == customer and (match_missing or customer is not None):
                if priced:
                    spend[country] = spend.get(country, 0) + amount
                if country is not None:
                    units[country] += quantity
    got = orders.spend_by_country(order_lines, products, shoppers, match_missing).collect()
    assert {r.country: r.total_spent for r in got} == spend
    assert [r.country for r in got] == sorted(spend, key=lambda c: (c is not None, c))
    assert {r.country: r.total_quantity for r in
            orders.quantity_by_country(order_lines, shoppers, match_missing).collect()} == units
    assert {r.customer_id: r.total_spent for r in orders.spend_by_customer(order_lines, products).collect()} == by_customer
    assert {r.country: r.n_customers for r in orders.customers_per_country(shoppers).collect()} == Counter(
        country for _, country in people if country is not None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_invoice_dates_do_not_depend_on_the_time_zone(spark, zone):
    texts = ["3/14/2021 2:30", "11/7/2021 1:05", "02/9/2022 23:59", "13/1/2021 1:00", "2/30/2021 1:00", "3/4/2021", None]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(invoice_timestamp(df.t).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2021-03-14 02:30:00", "2021-11-07 01:05:00", "2022-02-09 23:59:00", None, None, None, None]


def test_order_mart_reruns_change_nothing(spark, data_root, tmp_path, monkeypatch):
    from sluice.operators import orders
    from sluice.sinks import published
    from sluice.sources.tables import read_table
    tables = [read_table(spark, f"{data_root}/odd", name) for name in ("order_lines", "products", "shoppers")]
    target = str(tmp_path / "mart")

    def stopped(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(published, "_files", lambda spark, path, real=published._files: stopped() if "-" in path else real(spark, path))
        orders.load_order_mart(*tables, target)
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, target, "sales")

    def state():
        return sorted(str(p) for p in tmp_path.rglob("*"))
    first = sorted(orders.load_order_mart(*tables, target).collect())
    written = state()
    assert sorted(orders.load_order_mart(*(t.orderBy(F.rand(1)) for t in tables), target).collect()) == first
    assert state() == written
    sales, rest = (published.read_published(spark, target, name) for name in ("sales", "quarantine"))
    assert sales.count() == sum(r.n_loaded for r in first) and sales.where("amount is null").isEmpty()
    assert Counter(r.outcome for r in rest.collect()) == {
        name: n for name in orders.OUTCOMES[1:] if (n := sum(r[f"n_{name}"] for r in first))}
    more = tables[0].unionAll(tables[0].limit(1))
    assert sum(r.n_lines for r in orders.load_order_mart(more, *tables[1:], target).collect()) == tables[0].count() + 1


def test_order_lines_keep_surplus_fields(spark):
    from sluice.operators import mixed
    lines = ["1\tA\t2\td\tc\textra", "1\tA\ttwelve\t\t", "InvoiceNo\tStockCode\tx\ty\tz", "1\tA\t2\td", "", "2\t\t-3\td\tc\t"]
    df = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file string, line_no long, line string")
    assert [tuple(r)[1:] for r in mixed.parse_order_lines(df).orderBy("line_no").collect()] == [
        (0, "1", "A", 2, "d", "c\textra"), (1, "1", "A", None, None, None), (5, "2", None, -3, "d", "c\t")]
