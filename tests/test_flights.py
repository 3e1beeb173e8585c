import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from sluice.operators import flights as ops
from sluice.plans import flights as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.solo_booking_fraction, plans.SOLO_BOOKING_FRACTION_SQL),
    (plans.airport_imbalance, plans.AIRPORT_IMBALANCE_SQL),
    (plans.route_passengers, plans.ROUTE_PASSENGERS_SQL),
    (plans.state_traffic, plans.STATE_TRAFFIC_SQL),
    (plans.airport_quarter_traffic, plans.AIRPORT_QUARTER_TRAFFIC_SQL),
    (plans.top_routes_per_origin, plans.TOP_ROUTES_PER_ORIGIN_SQL),
    (plans.round_trip_routes, plans.ROUND_TRIP_ROUTES_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flight_queries_match_sql(spark, data_root, plan, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(plan(spark, root), duck(root), sql)


FLIGHT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("itin_id", T.LongType()), ("year", T.IntegerType()), ("quarter", T.IntegerType()),
    ("origin", T.StringType()), ("origin_state", T.StringType()), ("dest", T.StringType()),
    ("dest_state", T.StringType()), ("passengers", T.DoubleType())]])


def flights(spark, rows):
    return spark.createDataFrame(
        [(i, 2021, 1, o, "S", d, "S", p) for i, (o, d, p) in enumerate(rows)], FLIGHT_SCHEMA)


def test_airport_totals_equal_loops(spark):
    rng = random.Random(23)
    rows = [(*rng.sample(["QXA", "QXB", "QXC", "QXD"], 2), float(rng.choice([1, 1, 1, 2, 4, 9]))) for _ in range(90)]
    solo, out, into = {}, Counter(), Counter()
    for origin, dest, passengers in rows:
        solo.setdefault(origin, []).append(passengers == 1)
        out[origin] += passengers
        into[dest] += passengers
    df = flights(spark, rows)
    assert {r.origin: r.solo_fraction for r in ops.solo_booking_fraction(df).collect()} == {
        k: sum(v) / len(v) for k, v in solo.items()}
    assert {r.airport: (r.total_out, r.total_in) for r in ops.airport_imbalance(df, 0).collect()} == {
        k: (out[k], into[k]) for k in out | into}


def test_imbalance_gap_is_inclusive_and_arrivals_only_airport(spark):
    df = flights(spark, [("A", "B", 9.0), ("C", "D", 8.0), ("E", "E", 4.0), ("F", "G", None)])
    got = {r.airport: (r.total_out, r.total_in) for r in ops.airport_imbalance(df, 9).collect()}
    assert got == {"A": (9.0, 0.0), "B": (0.0, 9.0)}
    every = {r.airport for r in ops.airport_imbalance(df, 0).collect()}
    assert every == {"A", "B", "C", "D", "E"}


def test_approx_distinct_itineraries_within_five_percent(spark, sf001):
    got = {r.origin: r.n_itin_est for r in plans.approx_distinct_itineraries_per_origin(spark, sf001).collect()}
    con = duck(sf001)
    want = dict(con.execute("SELECT origin, count(DISTINCT itin_id) FROM itineraries GROUP BY origin").fetchall())
    assert set(got) == set(want)
    for k, d in want.items():
        assert abs(got[k] - d) <= 0.05 * d
