import random
import re
from collections import Counter, defaultdict

import pytest

from sluice.llm import divergence as dv


def brute(rows, min_docs, top):
    docs = [("".join(c.lower() if c < "\x7f" else c for c in t or ""), lang or "", s or "") for t, lang, s in rows]
    words = [(re.findall(r"[^\x00-\x60\x7B-\x7F]+", t), lang, s) for t, lang, s in docs]
    out = {}
    for lang in {w[1] for w in words}:
        in_docs, counts, everywhere = Counter(), defaultdict(Counter), Counter()
        for found, own, source in words:
            if own == lang:
                in_docs.update(set(found))
                counts[source].update(found)
                everywhere.update(found)
        kept = [t for t, n in in_docs.items() if n >= min_docs]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}
        p = {s: shares(c) for s, c in counts.items()}
        q = shares(everywhere)
        for s in p:
            pair = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in p if o != s)
            term = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t])[:top]
            for part, items in (("pair", pair), ("term", term)):
                out.update({(lang, s, part, k + 1): (item.decode(), -value) for k, (value, item) in enumerate(items)})
    return out


def found(df):
    rows = df.collect()
    got = {(r.lang, r.source, r.part, r["rank"]): (r.item, r.value) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("seed, min_docs, top", [(1, 3, 200), (2, 5, 4), (3, 1, 10)])
def test_equals_brute_force(spark, monkeypatch, seed, min_docs, top):
    monkeypatch.setattr(dv, "SEGMENT_WORDS", 100)
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcé€") for _ in range(rng.choice([1, 2, 3, 7, 12]))) for _ in range(300)]
    words += [w + rng.choice("xyz") for w in words[:100]]
    rows = [(" ".join(rng.choice(words[:rng.choice([5, 60, 400])]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None])) for _ in range(150)]
    rows += [(None, "en", "mute"), ("", "xx", "y"), ("once", "xx", "z"), ("A1b A1b", "en", "a"), rows[0], rows[0], ("ab " * 30_000, "de", "long")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    assert found(dv.source_divergence(docs, min_docs, top)) == brute(rows, min_docs, top)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(dv, "MAX_FILTER_BITS", 64)
    rng = random.Random(5)
    rows = [(" ".join("".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(30)), "en", rng.choice("st")) for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert found(dv.source_divergence(docs)) == brute(rows, 3, 200)


def test_rare_prefixes_end_early(spark):
    texts = ["common words common", "common wordy once", "common wit"]
    segments = dv.term_segments(spark.createDataFrame([(t, "en", "s") for t in texts], "text string, lang string, source string").coalesce(1))
    segment = dv.Segment(segments.first().asDict())
    segment.keep(3, dv.frequent_prefixes(segments, 3, [], 2))
    assert {segment.terms[k] for k in segment.numbers} == {b"common", b"words", b"wordy"}


def test_no_documents(spark):
    assert found(dv.source_divergence(spark.createDataFrame([], "text string, lang string, source string"))) == {}
