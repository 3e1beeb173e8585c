import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import near_duplicates as nd
from sluice.operators.graph_iterative import component_stars


def plain_simhash(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aAbÉ \t\x0b\x1c\xa0\n"), st.characters(codec="utf-8")), max_size=60))
def test_fingerprint_definition(text):
    assert nd.simhash(text) == plain_simhash(text)


def brute_components(prints):
    label = list(range(len(prints)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                label[max(root(a), root(b))] = min(root(a), root(b))
    return [root(k) for k in range(len(prints))]


@pytest.mark.parametrize("leaf_points, task_points", [(1 << 11, 1 << 17), (20, 7)])
def test_links_join_exactly_the_true_clusters(spark, monkeypatch, leaf_points, task_points):
    monkeypatch.setattr(nd, "LEAF_POINTS", leaf_points)
    rng = random.Random(leaf_points)
    prints = {0, (1 << 64) - 1}
    for _ in range(150):
        at = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 8])):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << bit
    dense = rng.getrandbits(64)
    prints |= {dense ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = nd._links(df, len(prints), leaf_points, task_points)
    assert links.count() <= 12 * len(prints)
    centre = {r.vertex: r.component for r in component_stars(links).collect()}
    got, want = {}, {}
    for s, root in zip(signed, brute_components(prints)):
        got.setdefault(centre.get(s, s), set()).add(s)
        want.setdefault(root, set()).add(s)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_leaves_multiply_with_the_fingerprints():
    rng = np.random.default_rng(1)
    searched = []
    for size in (1 << 14, 1 << 18):
        points = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        tree, _ = nd.build_tree(points[:size >> 6], nd.HALVES[0], 8)
        leaves = list(nd.route(tree, nd.HALVES[0], points, np.arange(size), np.ones(size, dtype=bool)))
        assert sum(home.sum() for _, _, home in leaves) == size
        searched.append(sum(int(home.sum()) * len(rows) for _, rows, home in leaves))
    # Sixteen times the fingerprints; a fixed tree would need 256 times the comparisons.
    assert searched[1] < 64 * searched[0]


def test_groups_of_documents(spark):
    rng = random.Random(4)
    prose = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(400)) for _ in range(8)]
    rows = [(10 * k + j, text + " tail" * (j % 2)) for k, text in enumerate(prose) for j in range(4)]
    rows += [(900, None), (901, ""), (902, " \n"), (None, prose[0]), (None, "alone"), (903, "only two"), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, "en", "s", 1, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    got = nd.near_duplicates(docs).collect()
    prints = [plain_simhash(t) for _, t in rows]
    roots = brute_components(prints)
    smallest = {r: min((rows[k][0] for k in range(len(rows)) if roots[k] == r and rows[k][0] is not None), default=None)
                for r in roots}
    want = [(i, f"{p:016x}", smallest[r]) for (i, _), p, r in zip(rows, prints, roots)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    kept = [r.doc_id for r in nd.one_per_group(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({s for s in smallest.values() if s is not None})
    assert kept.count(None) == 2
    assert nd.near_duplicates(docs.limit(0)).count() == 0
