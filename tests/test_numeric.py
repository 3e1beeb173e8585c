import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from sluice.operators import numeric as ops
from sluice.plans import numeric as plans
from tests.oracle import assert_same, duck

NAN, INF = float("nan"), float("inf")
SCHEMA = T.StructType([T.StructField("g", T.LongType()), T.StructField("o", T.LongType()),
                       T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                       T.StructField("k", T.LongType())])


def series(spark, groups):
    rows, o = [], 0
    for g, values in groups.items():
        for v in values:
            o += 3
            rows.append((g, o, v, v, None if v is None or v != v or abs(v) > 1e15 else int(v)))
    return spark.createDataFrame(rows, SCHEMA)


def same(a, b, rel=1e-9):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if a in (INF, -INF, 0.0) or b in (INF, -INF, 0.0):
        return a == b
    return abs(a - b) <= rel * max(abs(a), abs(b))


def seq_product(values):
    p = 1.0
    for v in values:
        if v is not None:
            p *= v
    return p


def test_powers_of_two_are_exact(spark):
    df = spark.range(-1074, 1024).selectExpr("id", "pow(2.0, cast(id as double)) AS p")
    for r in df.collect():
        assert r.p == math.ldexp(1.0, r.id)


def test_folds_equal_loops(spark):
    rng = random.Random(31)
    groups = {g: [rng.choice([0.5, 6.0, 7.0, 12.0, 2.25, None]) for _ in range(g)] for g in (1, 6, 15)} | {90: [None]}
    df = series(spark, groups)
    total = {r.g: r.total for r in ops.group_sum(df, "x", ["g"]).collect()}
    product = {r.g: r.product for r in ops.sequential_product(df, "x", "o", ["g"]).collect()}
    logs = {r.g: r.log_sum for r in ops.group_log_sum(df, "x", ["g"]).collect()}
    squares = {r.g: r.even_square_sum for r in ops.group_even_square_sum(df, "k", ["g"]).collect()}
    weighted = {r.g: r.weighted_sum for r in ops.position_weighted_sum(df, "x", "o", ["g"]).collect()}
    exact = {r.g: r.total for r in ops.exact_sum(df, "x", ["g"]).collect()}
    for g, values in groups.items():
        own = [v for v in values if v is not None]
        assert total[g] == exact[g] == math.fsum(own)
        assert same(product[g], math.prod(own)) and same(logs[g], math.log(math.prod(own)) if own else 0.0)
        assert squares[g] == sum(int(v) ** 2 for v in own if int(v) % 2 == 0)
        assert same(weighted[g], sum((k + 1) * v for k, v in enumerate(own)))


@pytest.mark.parametrize("block", [1, 2, 4, 1 << 16])
def test_exact_sum_and_weights_do_not_depend_on_blocks(spark, block):
    rng = random.Random(block)
    values = [rng.choice([1.0, 1e100, -1e100, 1e-300, 5e-324, 3.5, -2.25, 1e300, -1e300])
              for _ in range(60)]
    df = series(spark, {1: values})
    got = ops.exact_sum(df, "x", ["g"]).first().total
    assert got == math.fsum(values)
    w = ops.position_weighted_sum(df.where("abs(x) < 1e200"), "x", "o", ["g"], block=block).first()
    kept = [v for v in values if abs(v) < 1e200]
    want = math.fsum((i + 1) * v for i, v in enumerate(kept))
    assert same(w.weighted_sum, want, 1e-9) or abs(w.weighted_sum - want) <= 1e-9 * sum(
        (i + 1) * abs(v) for i, v in enumerate(kept))


@pytest.mark.parametrize("values", [
    [1e200, 1e200, 0.0], [0.0, 1e200, 1e200], [1e-200, 1e-200, INF], [INF, 2.0, -0.0],
    [-2.0, 0.0], [2.0, -INF], [NAN, 1.0], [1e300, 1e10, 1e-300], [-1.5, -2.0, 3.0],
    [1e-320, 1e10], [1e308, 10.0, 1e-308], [1.7976931348623157e308], [-1.7976931348623157e308, 0.5, 2.0],
    [5e-324, 0.5, 1e300], [1e-200, 1e-120, 1e100], [5e-324, 0.6, 0.6, 1e300], [2.5, 5e-324, 3.0, 0.5, -1e200],
    [1e-160, 1e-160, 7.0, 1e200, 1e-200, 1e-160, 1e160], []])
@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_sequential_product_follows_ieee_order(spark, values, block):
    df = series(spark, {7: values} if values else {7: [None]})
    got = ops.sequential_product(df, "x", "o", ["g"], block=block).first().product
    want = seq_product(values)
    assert same(got, want), (got, want)
    if want == 0.0:
        assert math.copysign(1, got) == math.copysign(1, want)


def test_exact_sum_overflow_rounds_to_infinity(spark):
    df = series(spark, {1: [1e308, 1e308, -1.0], 2: [-1e308, -1e308], 3: [1e308, 1e308, -1e308]})
    got = {r.g: r.total for r in ops.exact_sum(df, "x", ["g"]).collect()}
    assert got == {1: INF, 2: -INF, 3: 1e308}


def test_exact_sum_non_finite_values(spark):
    df = series(spark, {1: [1.0, NAN, 2.0], 2: [INF, 1.0], 3: [-INF, 5.0], 4: [INF, -INF], 5: [NAN, INF]})
    got = {r.g: r.total for r in ops.exact_sum(df, "x", ["g"]).collect()}
    assert math.isnan(got[1]) and got[2] == INF and got[3] == -INF
    assert math.isnan(got[4]) and math.isnan(got[5])
    table = ops.exact_sum(df, "x", []).first()
    assert table.n == 11 and math.isnan(table.total)


def test_table_reductions_on_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert tuple(ops.exact_sum(df, "x", []).first()) == (0, 0.0)
    assert tuple(ops.position_weighted_sum(df, "x", "o", []).first()) == (0, 0.0)


def values_by_series(con):
    rows = con.execute("SELECT series_id, reading_id, x, y, k FROM measurements ORDER BY reading_id").fetchall()
    out = {}
    for s, r, x, y, k in rows:
        out.setdefault(s, []).append((x, y, k))
    return out


def ieee_sum(values):
    vals = [v for v in values if v is not None]
    if any(math.isnan(v) for v in vals) or (INF in vals and -INF in vals):
        return NAN
    if INF in vals:
        return INF
    if -INF in vals:
        return -INF
    return math.fsum(vals)


def ieee_ln(v):
    if math.isnan(v) or v < 0:
        return NAN
    if v == 0:
        return -INF
    return math.log(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_reductions_against_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ref = values_by_series(duck(root))

    def check(plan, col, fn, rel=1e-9, scale=None):
        got = {r.series_id: r[col] for r in plan(spark, root).collect()}
        assert set(got) == set(ref)
        for s, rows in ref.items():
            want = fn(rows)
            if scale is not None and math.isfinite(want) and math.isfinite(got[s]):
                assert abs(got[s] - want) <= rel * scale(rows), (plan.__name__, s, got[s], want)
            else:
                assert same(got[s], want, rel), (plan.__name__, s, got[s], want)

    def abs_x(rows):
        return sum(abs(x) for x, _, _ in rows if x is not None)

    def abs_y(rows):
        return sum(abs(y) for _, y, _ in rows if y is not None)

    def abs_ix(rows):
        return sum((i + 1) * abs(x) for i, x in enumerate(x for x, _, _ in rows if x is not None))

    check(plans.group_sum, "total", lambda rows: ieee_sum([x for x, _, _ in rows]), scale=abs_x)
    check(plans.group_compensated_sum, "total", lambda rows: ieee_sum([x for x, _, _ in rows]))
    check(plans.group_product, "product", lambda rows: seq_product([x for x, _, _ in rows]))
    check(plans.group_log_sum, "log_sum",
          lambda rows: ieee_sum([ieee_ln(x) for x, _, _ in rows if x is not None]), 1e-9)
    check(plans.group_pair_sums, "sum_x", lambda rows: ieee_sum([x for x, _, _ in rows]), scale=abs_x)
    check(plans.group_pair_sums, "sum_y", lambda rows: ieee_sum([y for _, y, _ in rows]), scale=abs_y)
    check(plans.group_sum_max, "sum_x", lambda rows: ieee_sum([x for x, _, _ in rows]), scale=abs_x)
    check(plans.group_sum_max, "max_y", lambda rows: max(
        [y for _, y, _ in rows if y is not None], key=lambda v: (math.isnan(v), v), default=-INF))
    check(plans.group_position_weighted_sum, "weighted_sum", lambda rows: ieee_sum(
        [(i + 1) * x for i, x in enumerate(x for x, _, _ in rows if x is not None)]), scale=abs_ix)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_reductions_against_python(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    xs = [r[0] for r in duck(root).execute("SELECT x FROM measurements ORDER BY reading_id").fetchall()
          if r[0] is not None]
    row = plans.table_compensated_sum(spark, root).first()
    assert row.n == len(xs) and same(row.total, ieee_sum(xs))
    row = plans.table_position_weighted_sum(spark, root).first()
    want = ieee_sum([(i + 1) * x for i, x in enumerate(xs)])
    assert row.n == len(xs)
    if math.isfinite(want):
        assert abs(row.weighted_sum - want) <= 1e-9 * sum((i + 1) * abs(x) for i, x in enumerate(xs))
    else:
        assert same(row.weighted_sum, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_even_square_sum_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(plans.group_even_square_sum(spark, root), duck(root), plans.GROUP_EVEN_SQUARE_SUM_SQL)


finite_doubles = st.floats(allow_nan=False, allow_infinity=False, width=64).filter(lambda v: abs(v) < 1e300)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(finite_doubles, st.sampled_from([1e100, -1e100, 5e-324, -0.0, 1.0])),
                min_size=0, max_size=40))
def test_exact_sum_equals_fsum_on_random_doubles(spark, values):
    df = series(spark, {1: values} if values else {1: [None]})
    got = ops.exact_sum(df, "x", ["g"]).first().total
    assert got == math.fsum(values)


product_factors = st.sampled_from([1e200, 1e-200, 1e150, 1e-150, 3.0, -2.5, 0.5, 0.0, -0.0, INF, -INF, NAN, 1.000001,
                                   1e-120, 5e-324, 0.6])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(product_factors, min_size=0, max_size=12), st.sampled_from([1, 2, 5, 1 << 16]))
def test_sequential_product_on_random_sequences(spark, values, block):
    df = series(spark, {3: values} if values else {3: [None]})
    got = ops.sequential_product(df, "x", "o", ["g"], block=block).first().product
    want = seq_product(values)
    assert same(got, want), (values, got, want)
