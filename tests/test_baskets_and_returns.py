import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import asof, baskets, retail
from sluice.plans import retail as plans
from sluice.sources.tables import SCHEMAS, read_table


def rules(invoices, support, confidence):
    """Every rule, by trying all sets of codes."""
    held, n = Counter(), len(invoices)
    for codes in invoices.values():
        for size in range(1, len(codes) + 1):
            held.update(itertools.combinations(sorted(codes), size))
    out = {}
    for codes, m in held.items():
        for y in codes:
            x = tuple(c for c in codes if c != y)
            if x and m >= support * n - 1e-9 and m / held[x] >= confidence:
                out[x, y] = (m, round(m / held[x], 9), round(m / held[x] * n / held[y,], 9))
    return out


@pytest.mark.parametrize("seed, n, support, confidence", [(1, 50, 0.02, 0.5), (2, 150, 0.02, 0.5), (3, 60, 0.1, 0.25), (4, 40, 0.3, 1.0)])
def test_rules_equal_brute_force(spark, seed, n, support, confidence):
    rng = random.Random(seed)
    invoices, lines = defaultdict(set), []
    for k in range(n):
        for code in rng.sample("abcdefGhg", rng.randint(1, 5)):
            invoices[k].add(code)
            lines += [(f"{k}", code)] * rng.randint(1, 2)
    lines += [("C1", "a"), ("C1", "z")] * 30
    df = spark.createDataFrame(lines, "invoice_no string, stock_code string")
    rows = baskets.association_rules(df, support, confidence).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.n_invoices, round(r.confidence, 9), round(r.lift, 9)) for r in rows}
    assert got == rules(invoices, support, confidence) and len(got) == len(rows)


def test_only_paired_codes_are_searched_for_sets(spark, monkeypatch):
    searched = []

    class Recorded(baskets.FPGrowth):
        def fit(self, rows):
            searched.extend(sorted(r["items"]) for r in rows.collect())
            return super().fit(rows)

    monkeypatch.setattr(baskets, "FPGrowth", Recorded)
    lines = [(f"{k}", code) for k in range(4) for code in ("a", "b", "cdef"[k], "cdef"[k - 1])]
    sets = baskets.frequent_sets(spark.createDataFrame(lines, "invoice_no string, stock_code string"), 2).collect()
    assert {tuple(r["items"]): r["n"] for r in sets} == {("a",): 4, ("b",): 4, ("a", "b"): 4, **{(c,): 2 for c in "cdef"},
                                                        **{(x, c): 2 for x in "ab" for c in "cdef"}, **{("a", "b", c): 2 for c in "cdef"}}
    searched.clear()
    lines = [(f"{k}", code) for k in range(4) for code in ("a", "b", "cd"[k % 2]) if k < 2 or code in "cd"]
    sets = baskets.frequent_sets(spark.createDataFrame(lines, "invoice_no string, stock_code string"), 2).collect()
    assert {tuple(r["items"]): r["n"] for r in sets} == {("a",): 2, ("b",): 2, ("c",): 2, ("d",): 2, ("a", "b"): 2}
    assert searched == [["a", "b"]] * 2


def test_rules_of_the_tables_and_of_no_lines(spark, sf001):
    lines = read_table(spark, sf001, "retail_lines")
    got = plans.product_association_rules(spark, sf001).collect()
    invoices = defaultdict(set)
    for r in lines.select("invoice_no", "stock_code").collect():
        if not r.invoice_no.startswith("C"):
            invoices[r.invoice_no].add(r.stock_code)
    for r in got[:20]:
        both = sum({*r.antecedent, r.consequent} <= codes for codes in invoices.values())
        assert r.n_invoices == both >= 0.02 * len(invoices)
    assert baskets.association_rules(lines.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [1, 7])
def test_latest_value_of_a_hot_key(spark, blocks):
    rng = random.Random(blocks)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 40)}", t, rng.random() < 0.1) for t in range(1500)]
    rows += [("late", 2000 + t, False) for t in range(300)] + [("once", 5000, True)] + [("once", 5001 + t, False) for t in range(600)]
    df = spark.createDataFrame(rows, "key string, t int, mark boolean")
    got = {(r.key, r.t): r.latest for r in asof.with_latest(df, ["key"], ["t"], F.when(F.col("mark"), F.col("t")), "latest", blocks).collect()}
    seen, want = {}, {}
    for key, t, mark in rows:
        if mark:
            seen[key] = t
        want[key, t] = seen.get(key)
    assert got == want


def test_hot_customer_is_dealt_over_blocks(spark):
    """A single customer and product: no block holds more than its share."""
    start = dt.datetime(2021, 1, 4)
    rows = [(f"{'C' if k % 3 == 0 else ''}{k}", "a1", None, 1, f"{(start + dt.timedelta(hours=k)).strftime('%m/%d/%Y %H:%M')}", None, "hub", None)
            for k in range(3000)]
    lines = spark.createDataFrame(rows, SCHEMAS["retail_lines"])
    got = {r.invoice_no: r.purchase_invoice_no for r in retail.match_returns_to_purchases(lines, 10).collect()}
    assert got == {f"C{k}": str(k - 1) if k else None for k in range(0, 3000, 3)}
    dealt = retail.with_invoice_ts(lines).repartitionByRange(10, "customer_id", "stock_code", "invoice_ts")
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) < 900
