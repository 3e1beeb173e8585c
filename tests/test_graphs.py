import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import graph as ops
from sluice.operators import graph_iterative as iterative
from sluice.plans import graphs as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.canonical_edges, plans.CANONICAL_EDGES_SQL),
    (plans.symmetric_edges, plans.SYMMETRIC_EDGES_SQL),
    (plans.check_symmetric, plans.CHECK_SYMMETRIC_SQL),
    (plans.check_non_redundant, plans.CHECK_NON_REDUNDANT_SQL),
    (plans.check_redundant, plans.CHECK_REDUNDANT_SQL),
    (plans.vertex_degrees, plans.VERTEX_DEGREES_SQL),
    (plans.degree_histogram, plans.DEGREE_HISTOGRAM_SQL),
    (plans.two_paths, plans.TWO_PATHS_SQL),
    (plans.triangles, plans.TRIANGLES_SQL),
    (plans.triangle_count, plans.TRIANGLE_COUNT_SQL),
    (plans.approx_triangle_count, plans.APPROX_TRIANGLE_COUNT_SQL),
    (plans.local_clustering_coefficient, plans.LOCAL_CLUSTERING_COEFFICIENT_SQL),
    (plans.friend_recommendations, plans.FRIEND_RECOMMENDATIONS_SQL),
    (plans.check_edge_list, plans.CHECK_EDGE_LIST_SQL),
    (plans.graph_file_report, plans.GRAPH_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_queries_match_sql(spark, data_root, plan, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(plan(spark, root), duck(root), sql)


EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])


def edges(spark, pairs):
    return spark.createDataFrame(pairs, EDGE_SCHEMA)


def mirrored(pairs):
    return pairs + [(b, a) for a, b in pairs if a != b]


WHEEL = [(40, k) for k in range(41, 46)] + [(k, k + 1) for k in range(41, 45)]


@pytest.mark.parametrize("pairs", [WHEEL, mirrored(WHEEL), mirrored(WHEEL) + [(41, 40)], WHEEL + [(44, 40)],
                                   WHEEL + [(40, 40)], mirrored(WHEEL) + [(40, 40)], [(8, 8)], []])
def test_forms_and_counts_equal_sets(spark, pairs):
    e = edges(spark, pairs)
    undirected = {(min(p), max(p)) for p in pairs}
    both = {(a, b) for p in undirected for a, b in (p, p[::-1])}
    friends = {v: {b for a, b in both if a == v and b != v} for v, _ in both}
    assert {tuple(r) for r in ops.canonical_edges(e).collect()} == undirected
    assert {tuple(r) for r in ops.symmetric_edges(e).collect()} == both
    once = len(set(pairs)) == len(pairs)
    assert ops.check_symmetric(e).first().ok is (once and set(pairs) == both)
    assert ops.check_non_redundant(e).first().ok is (len(pairs) == len(undirected))
    assert ops.check_redundant(e).first().ok is (once and set(pairs) == both and all(a != b for a, b in pairs))
    assert ops.two_paths(e).count() == sum(len(f) * (len(f) - 1) for f in friends.values())
    assert ops.triangle_count(e).first().n_triangles == sum(
        (a, b) in both and (b, c) in both and (a, c) in both for a, b, c in itertools.combinations(sorted(friends), 3))


@pytest.mark.parametrize("part", [1, 7, 1000])
def test_pairs_of_a_hub_do_not_depend_on_parts(spark, part):
    star = [(0, k) for k in range(1, 30)] + [(3, 4), (4, 3), (5, 5)]
    got = sorted(tuple(r) for r in ops.two_paths(edges(spark, star), part=part).collect())
    friends = {0: set(range(1, 30)), 3: {0, 4}, 4: {0, 3}}
    assert got == sorted((mid, a, b) for mid, own in friends.items() for a in own for b in own if a != b)


def test_triangles_match_brute_force_on_random_graphs(spark):
    rng = random.Random(7)
    for n, p in [(12, 0.5), (25, 0.2), (8, 1.0)]:
        pairs = [(a, b) for a in range(n) for b in range(n) if a != b and rng.random() < p / 2]
        pairs += [(0, 0), (1, None)] if n > 1 else []
        adj = {(min(a, b), max(a, b)) for a, b in pairs if b is not None and a != b}
        want = {(a, b, c) for a, b, c in itertools.combinations(range(n), 3)
                if (a, b) in adj and (b, c) in adj and (a, c) in adj}
        got = [tuple(r) for r in ops.triangles(edges(spark, pairs)).collect()]
        assert sorted(got) == sorted(want)
        assert sorted(map(tuple, ops.triangles(edges(spark, pairs), part=2).collect())) == sorted(want)


def test_wedges_of_a_hub_meet_in_cells(spark):
    oriented = spark.createDataFrame([(0, v, 1) for v in range(1, 401)] + [(1, 2, 1)], "u long, v long, deg_v long")
    left, right, meet = ops._wedge_sides(oriented, [], 20)
    pairs = left.join(right, meet).groupBy(*meet).count().collect()
    assert sum(r["count"] for r in pairs) == 400 * 400 + 1
    assert len(pairs) == 401 and max(r["count"] for r in pairs) <= 4 * 20 * 20


def test_text_ids_compare_as_text(spark):
    schema = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])
    e = spark.createDataFrame([("9", "10"), ("10", "11"), ("9", "11")], schema)
    assert [tuple(r) for r in ops.canonical_edges(e).orderBy("src", "dst").collect()] == [
        ("10", "11"), ("10", "9"), ("11", "9")]
    assert ops.triangle_count(e).first().n_triangles == 1


def test_connected_components_small(spark):
    e = edges(spark, [(5, 6), (6, 7), (2, 7), (10, 11), (12, 12), (3, None), (20, 21), (21, 22), (22, 20)])
    got = {r.vertex: r.component for r in iterative.connected_components(e).collect()}
    assert got == {5: 2, 6: 2, 7: 2, 2: 2, 10: 10, 11: 10, 12: 12, 20: 20, 21: 20, 22: 20}


def test_connected_components_long_path(spark):
    n = 60
    pairs = [(i, i + 1) for i in range(n)] + [(1000 + i, 999 + i) for i in range(1, 30)]
    rng = random.Random(3)
    rng.shuffle(pairs)
    got = {r.vertex: r.component for r in iterative.connected_components(edges(spark, pairs)).collect()}
    assert all(got[i] == 0 for i in range(n + 1))
    assert all(got[1000 + i] == 999 + 1 for i in range(0, 30))


def test_connected_components_laws_on_table(spark, sf001):
    comp = plans.connected_components(spark, sf001)
    got = {r.vertex: r.component for r in comp.collect()}
    con = duck(sf001)
    rows = con.execute("SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for v in list(parent):
        want.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in want.values() for v in members}
    assert got == expected


def test_pagerank_matches_dense_solution(spark, sf001):
    import numpy as np
    got = {r.vertex: r.rank for r in plans.pagerank(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute("""SELECT DISTINCT least(src,dst), greatest(src,dst) FROM social_edges
                          WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst""").fetchall()
    verts = sorted({v for r in rows for v in r})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    deg = np.zeros(n)
    for a, b in rows:
        deg[idx[a]] += 1
        deg[idx[b]] += 1
    m = np.zeros((n, n))
    for a, b in rows:
        m[idx[b], idx[a]] += 1 / deg[idx[a]]
        m[idx[a], idx[b]] += 1 / deg[idx[b]]
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(verts)
    worst = max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in verts)
    assert worst < 1e-3


def brute_recommendations(pairs, k=10):
    nbrs = {}
    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    out = set()
    for v in nbrs:
        scores = {}
        for mid in nbrs[v]:
            for w in nbrs[mid]:
                if w != v and w not in nbrs[v]:
                    scores[w] = scores.get(w, 0) + 1
        top = sorted(scores.items(), key=lambda t: (-t[1], t[0]))[:k]
        out |= {(v, i + 1, w, c) for i, (w, c) in enumerate(top)}
    return out


@pytest.mark.parametrize("heavy_degree", [None, 0, 2, 5])
def test_friend_recommendations_match_brute_force(spark, heavy_degree):
    rng = random.Random(5)
    pairs = [(0, i) for i in range(1, 60)] + [(1, i) for i in range(30, 80)]
    pairs += [(a, b) for a in range(2, 90) for b in range(a + 1, 90) if rng.random() < 0.04]
    pairs += [(200, 201), (201, 202), (5, 5), (7, None)]
    got = {tuple(r) for r in ops.friend_recommendations(edges(spark, pairs), k=10,
                                                        heavy_degree=heavy_degree).collect()}
    assert got == brute_recommendations(pairs)


def test_friend_recommendations_on_stars(spark):
    star = [(0, i) for i in range(1, 40)]
    got = {tuple(r) for r in ops.friend_recommendations(edges(spark, star), k=10).collect()}
    assert got == brute_recommendations(star)
    two = [(0, i) for i in range(1, 40)] + [(100, i) for i in range(20, 60)]
    got = {tuple(r) for r in ops.friend_recommendations(edges(spark, two), k=10, heavy_degree=3).collect()}
    assert got == brute_recommendations(two)


def test_friend_recommendations_keep_few_candidates(spark, monkeypatch):
    """Between steps only the best candidates are kept, not every pair with a common friend."""
    kept, stored = {}, ops.written
    monkeypatch.setattr(ops, "written", lambda df, name, *rest: kept.setdefault(name, stored(df, name, *rest)))
    rng = random.Random(6)
    pairs = [(a, b) for a in range(120) for b in range(a) if rng.random() < 0.1]
    got = {tuple(r) for r in ops.friend_recommendations(edges(spark, pairs), k=3).collect()}
    assert got == brute_recommendations(pairs, 3)
    assert kept["suggested"].count() == len(got) == 360


def brute_cores(pairs):
    nbrs = {}
    for a, b in pairs:
        if a is None or b is None:
            continue
        nbrs.setdefault(a, set())
        nbrs.setdefault(b, set())
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    deg = {v: len(n) for v, n in nbrs.items()}
    core, left, k = {}, set(nbrs), 0
    while left:
        v = min(left, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        left.remove(v)
        for w in nbrs[v]:
            if w in left:
                deg[w] -= 1
    return core


def test_core_numbers_match_peeling(spark):
    rng = random.Random(9)
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 40) if rng.random() < 0.15]
    pairs += [(0, i) for i in range(40, 70)] + [(100, 100), (101, None), (5, 6), (6, 5)]
    got = {r.vertex: r.core for r in iterative.core_numbers(edges(spark, pairs)).collect()}
    assert got == brute_cores(pairs)


def test_core_numbers_on_table(spark, sf001):
    got = {r.vertex: r.core for r in plans.k_core_decomposition(spark, sf001).collect()}
    rows = duck(sf001).execute("SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL").fetchall()
    assert got == brute_cores(rows)


def test_core_numbers_broadcast_hubs_only(spark):
    n = 60_000
    ring = spark.range(n).selectExpr("id src", f"explode(array((id + 1) % {n}, (id + 2) % {n})) dst")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    try:
        assert [tuple(r) for r in iterative.core_numbers(ring).groupBy("core").count().collect()] == [(4, n)]
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_core_numbers_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(5000)]
    ring = [(10_000 + k, 10_000 + (k + 1) % 500) for k in range(500)] + [(10_000, 0)]
    got = {r.vertex: r.core for r in iterative.core_numbers(edges(spark, chain + ring)).collect()}
    assert got == {k: 1 for k in range(5001)} | {10_000 + k: 2 for k in range(500)}


def test_hot_keys_are_joined_apart(spark):
    from sluice.operators.joins import join_counted
    rows = spark.createDataFrame([(k % 7 if k % 3 else 1, k) for k in range(300)] + [(None, 1)], "key long, v long")
    groups = rows.where("key is not null").groupBy("key").count()
    want = sorted(tuple(r) for r in rows.join(groups, "key").collect())
    for hot_keys in (0, 1, 3, 100):
        assert sorted(tuple(r) for r in join_counted(rows, groups, ["key"], "count", hot_keys).collect()) == want


def test_pairs_of_a_hub_are_spread_over_tasks(spark):
    star = spark.range(1, 1025).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    sizes = [r["count"] for r in ops.two_paths(star, part=64).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1024 * 1023
    assert max(sizes) < sum(sizes) / 3


def test_pagerank_of_a_long_path_takes_few_rounds(spark, monkeypatch):
    import numpy as np
    rounds, stored = [], iterative.checkpointed
    monkeypatch.setattr(iterative, "checkpointed", lambda df: rounds.append(df) or stored(df))
    path = spark.range(11).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = {r.vertex: r.rank for r in iterative.pagerank(path, checkpoint_every=1).collect()}
    links = np.eye(12, k=1) + np.eye(12, k=-1)
    want = np.linalg.solve(np.eye(12) - 0.85 * links / links.sum(axis=0), np.full(12, 0.15 / 12))
    assert [got[v] for v in range(12)] == pytest.approx(want, rel=1e-4)
    assert len(rounds) < 20
