import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import spelling as sp


@cache
def edits(word, letters="abcdeéÉàÀ"):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute(texts, min_letters, min_count, ratio):
    found = Counter()
    for text in texts:
        lower = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "")
        found.update(w for w in re.findall(r"[a-zÀ-ÿ]+", lower) if len(w) >= min_letters)
    n = {w: c for w, c in found.items() if c >= min_count}
    near = {w: [v for v in edits(w) if v in n] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def variants(spark, texts, *args):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    rows = sp.spelling_variants(docs, *args).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("seed, args", [(1, (4, 1, 2)), (2, (5, 2, 3)), (3, (7, 1, 10))])
def test_equals_brute_force(spark, seed, args):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    for _ in range(3):
        words += [rng.choice(sorted(edits(w, "abcdeé"))) for w in words]
    texts = [rng.choice([" ", ", ", "9"]).join(rng.choice(words[:rng.choice([3, 30, len(words)])]) for _ in range(rng.randint(0, 90)))
             for _ in range(200)]
    texts += [None, "", texts[0].upper(), "ÉÀABCDE éÀabcde × ÷÷÷÷÷÷÷", "aaaaaaaaaa aaaaaaaaa aaaaaaaa " * 40, "a" * 5000, "a" * 5001]
    assert variants(spark, texts, *args) == brute(texts, *args)


def test_chains_lead_to_the_last_form(spark):
    counts = {"abcdefg": 1, "abcdefh": 10, "abcdeih": 100, "abcdkih": 1000, "abclkih": 10_000, "unlikely": 3}
    got = variants(spark, [" ".join([w] * n) for w, n in counts.items()], 7, 1, 10)
    assert {w: v[1] for w, v in got.items()} == {w: "unlikely" if w == "unlikely" else "abclkih" for w in counts}


def test_no_texts(spark):
    assert variants(spark, []) == {} and variants(spark, [None, "short"]) == {}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text("ab", min_size=4, max_size=7), min_size=2, max_size=40, unique=True))
def test_each_pair_comes_once(spark, words):
    pairs = sp.one_edit_apart(spark.createDataFrame([(w, 1) for w in words], "word string, n int").coalesce(1)).collect()
    got = sorted(tuple(sorted((r.word, r.near))) for r in pairs)
    assert got == sorted((a, b) for a in words for b in words if a < b and b in edits(a, "ab"))
