import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import decontamination as de

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=40))
def test_words(text):
    assert [w.decode() for w in de.words(text)] == plain_words(text)


def brute(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            words = plain_words(item)
            for k in range(max(len(words) - 9, min(len(words), 1))):
                window = words[k:k + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def sample(seed):
    rng = random.Random(seed)
    some = lambda n, v: " ".join(rng.choice("abcdefghij"[:v]) for _ in range(n))
    items = [(k, some(rng.choice([1, 3, 9, 10, 11, 25]), 10)) for k in range(12)]
    items += [(100, None), (101, "?!"), (3, items[3][1])]
    docs = [(k, some(rng.choice([0, 2, 30, 200]), rng.choice([3, 10]))) for k in range(60)]
    docs += [(200 + k, f"{some(4, 5)}, {text}; {some(4, 5).upper()}") for k, (_, text) in enumerate(items)]
    return docs + [(300, None), (301, ""), (7, docs[7][1])], items


def test_contamination_equals_brute_force(spark):
    docs, items = sample(1)
    d = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, row int, items string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, de.contamination(d, b).collect()), key=str) == brute(docs, items)
    assert not any(r.contaminated for r in de.contamination(d, b.limit(0)).collect())
    assert de.contamination(d.limit(0), b).count() == 0


def test_blocks_and_small_segments_change_nothing(spark):
    docs, items = sample(2)
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    rows = lambda df: sorted(map(tuple, df.select("doc_id", "item_id", "start", "end").collect()))
    whole = rows(de.find_passages(de.build_index(d), b))
    assert whole and rows(de.find_passages(de.build_index(d, segment_words=50), b, block_bytes=60)) == whole


def test_near_matches(spark):
    docs = [(1, "x alpha y beta gamma"), (2, "gamma beta alpha"), (3, "alpha beta x x x gamma"), (4, "alpha beta")]
    found = de.find_passages(de.build_index(spark.createDataFrame(docs, "doc_id long, text string")),
                             spark.createDataFrame([(9, "Alpha beta gamma")], "item_id long, text string"), near_words=4)
    assert sorted((r.doc_id, r.start, r.end) for r in found.collect()) == [(1, 1, 5), (2, 0, 3)]


def test_merged_spans():
    starts, ends = de.merge_spans(np.array([5, 0, 2, 9]), np.array([6, 3, 5, 12]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [6, 12])


def test_documents_with_passages_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"start {passage} end", "en", "a", 3, 0), (2, "clean text", None, None, None, 0),
            (None, "no id", "en", "a", 1, 0), (4, None, "en", "a", 1, 0)]
    d = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found int")
    b = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.doc_id for r in de.without_benchmark_passages(d, b).collect()} == {2, None, 4}
