import random
from collections import Counter, defaultdict, deque

import pytest

from sluice.operators import graph_iterative as iterative
from sluice.plans import graphs as plans
from sluice.sources.tables import read_table


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def breadth_first(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    if not near:
        return {}
    hops, queue = {max(near): 0}, deque([max(near)])
    while queue:
        a = queue.popleft()
        for b in near[a] - hops.keys():
            hops[b] = hops[a] + 1
            queue.append(b)
    return hops


def hops(df):
    rows = df.collect()
    assert len({r.vertex for r in rows}) == len(rows)
    return {r.vertex: r.hops for r in rows}


@pytest.mark.parametrize("seed, n, m", [(1, 60, 70), (2, 200, 230), (3, 30, 200)])
def test_hops_equal_breadth_first_search(spark, seed, n, m):
    rng = random.Random(seed)
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)] + [(5, None), (None, 6), (n + 5, n + 5)]
    pairs += [(0, n - 1), (n - 1, 0), (0, n - 1)]
    assert hops(iterative.hops_from_largest(edges(spark, pairs))) == breadth_first(pairs)


def test_hops_of_the_table_and_of_no_edges(spark, sf001):
    pairs = [tuple(r) for r in read_table(spark, sf001, "social_edges").collect()]
    assert hops(plans.degrees_of_separation(spark, sf001)) == breadth_first(pairs)
    assert hops(iterative.hops_from_largest(edges(spark, [(1, 1), (2, None)]))) == {}


def test_long_thin_graphs_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(iterative, "_kept", lambda df, run=iterative._kept: rounds.append(1) or run(df))
    ladder = [(2 * k, 2 * k + 1) for k in range(1000)] + [(k, k + 2) for k in range(1998)]
    pairs = [(10_000 + k, 10_001 + k) for k in range(5000)] + ladder + [(10_000, 0)]
    assert hops(iterative.hops_from_largest(edges(spark, pairs))) == breadth_first(pairs)
    assert len(rounds) < 200


def planted(rng, groups, size):
    pairs = [(g * size + a, g * size + b) for g in range(groups) for a in range(size) for b in range(a) if rng.random() < 0.5]
    return pairs + [(rng.randrange(groups * size), rng.randrange(groups * size)) for _ in range(groups * 4)]


def test_planted_communities_are_found(spark):
    pairs = planted(random.Random(3), 8, 20)
    got = {r.vertex: r.community for r in iterative.communities(edges(spark, pairs + [(900, 900), (5, None)])).collect()}
    found = defaultdict(list)
    for vertex, community in got.items():
        found[community].append(vertex)
    assert all(community == min(members) for community, members in found.items())
    assert found.pop(900) == [900]
    right = sum(max(Counter(v // 20 for v in members).values()) for members in found.values())
    assert right >= 155 and len(found) <= 9


def test_communities_of_the_table_beat_components(spark, sf001):
    got = plans.friend_communities(spark, sf001)
    links = iterative.simple_adjacency(read_table(spark, sf001, "social_edges")).selectExpr("src u", "dst v", "1L w")
    assert iterative.modularity(links, got.selectExpr("vertex u", "community c")) > 0.3
    assert iterative.communities(edges(spark, [])).count() == 0


def test_communities_broadcast_no_table_of_vertices(spark, monkeypatch):
    plans_run = []

    def kept(df, run=iterative._kept):
        plans_run.append(df._jdf.queryExecution().executedPlan().toString())
        return run(df)

    monkeypatch.setattr(iterative, "_kept", kept)
    got = iterative.communities(edges(spark, planted(random.Random(5), 3, 8)), rounds=1)
    plans_run.append(got._jdf.queryExecution().executedPlan().toString())
    assert len(plans_run) > 5
    assert not [plan for plan in plans_run if "Broadcast" in plan]
