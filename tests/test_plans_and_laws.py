"""Plan shape and cross-query laws on the sf0.01 tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from sluice.operators import graph, text
from sluice.plans import cities, flights, graphs, numeric, orders, retail
from sluice.plans import text as text_plans
from sluice.sources.tables import read_table
from tests.oracle import rows_of_spark

BATCH_PLANS = [
    cities.state_summary, cities.city_file_quality, flights.airport_imbalance, flights.top_routes_per_origin,
    retail.invoice_amount, retail.customer_rfm, retail.product_pair_counts, retail.top_products_by_revenue,
    orders.spend_by_country, orders.quantity_by_country, orders.unpriced_order_lines,
    text_plans.word_count, text_plans.tf_idf, text_plans.top_words_per_shard, text_plans.inverted_index,
    graphs.check_symmetric, graphs.vertex_degrees, graphs.two_paths,
    numeric.group_product, numeric.group_position_weighted_sum, numeric.table_position_weighted_sum,
]


def formatted(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("plan", BATCH_PLANS, ids=[p.__name__ for p in BATCH_PLANS])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, plan):
    text_ = formatted(plan(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|NestedLoopJoin", text_)


def test_scans_read_only_needed_columns(spark, sf001):
    text_ = formatted(retail.invoice_amount(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text_).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"invoice_no", "quantity", "unit_price"}
    text_ = formatted(flights.airport_quarter_traffic(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(quarter)]" in text_


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in formatted(text_plans.top_words_per_shard(spark, sf001))


def test_word_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    a = rows_of_spark(text.word_count(lines))
    b = rows_of_spark(text.word_count(lines.repartition(13, "line")))
    assert a == b
    by_shard = text.word_count_by_shard(lines).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    assert rows_of_spark(by_shard) == a


def test_graph_form_laws(spark, sf001):
    edges = read_table(spark, sf001, "social_edges")
    canon = graph.canonical_edges(edges)
    assert graph.check_non_redundant(canon).first().ok is True
    assert rows_of_spark(graph.canonical_edges(canon)) == rows_of_spark(canon)
    sym = graph.symmetric_edges(edges.where("src <> dst"))
    assert graph.check_symmetric(sym).first().ok is True
    assert graph.check_redundant(sym).first().ok is True
    n_loops = canon.where("src = dst").count()
    assert graph.symmetric_edges(edges).count() == 2 * (canon.count() - n_loops) + n_loops


def test_triangle_laws(spark, sf001):
    edges = read_table(spark, sf001, "social_edges")
    n = graph.triangle_count(edges).first().n_triangles
    assert n == graph.triangles(edges).count()
    per_vertex = graph.local_clustering_coefficient(edges).agg(F.sum("n_triangles")).first()[0]
    assert per_vertex == 3 * n
    paths = graph.two_paths(edges).count()
    degs = graph.vertex_degrees(edges).select(F.sum(F.col("degree") * (F.col("degree") - 1))).first()[0]
    assert paths == degs


def test_order_pricing_partitions_lines(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    unpriced = orders.unpriced_order_lines(spark, sf001).count()
    priced_lines = lines.join(read_table(spark, sf001, "products").select("stock_code").distinct(),
                              "stock_code", "left_semi").count()
    assert unpriced + priced_lines == lines.count()


def test_invoice_amount_laws(spark, sf001):
    a = {r.invoice_no: r.amount for r in retail.invoice_amount(spark, sf001).collect()}
    b = {r.invoice_no: r.amount for r in retail.invoice_quantity_amount(spark, sf001).collect()}
    c = {r.invoice_no: r.amount for r in retail.invoice_lines_amount(spark, sf001).collect()}
    assert a == b == c


def test_city_laws(spark, sf001):
    parsed = cities.parse_city_lines(spark, sf001).count()
    hist = cities.zip_count_histogram(spark, sf001).agg(F.sum("n_cities")).first()[0]
    assert hist == parsed
    q = cities.city_file_quality(spark, sf001).agg(
        F.sum("n_lines"), F.sum(F.col("n_blank") + F.col("n_banner") + F.col("n_header")
                                + F.col("n_short") + F.col("n_rows")), F.sum("n_rows")).first()
    assert q[0] == q[1] and q[2] == parsed
