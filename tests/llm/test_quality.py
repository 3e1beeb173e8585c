import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import quality as q


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = sum(line in lines[:k] for k, line in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside))


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(["a", "b", "é", " ", " ", "\n", "a b a b\n", "#|", "\xa0", "\x1c"]), max_size=80)
                 .map("".join), st.text(st.characters(codec="utf-8"))))
def test_measures(text):
    assert q.measure(text) == plain_measures(text)


def prose(rng, n=60):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_outliers_of_each_group_go(spark):
    rng = random.Random(1)
    rows = []
    for k in range(400):
        lang, source = rng.choice([("en", "web"), ("de", "web"), (None, "code"), ("en", None)])
        text = prose(rng)
        if source == "code":
            text = text.replace(" ", " # ", 20)
        rows.append((k, text, lang, source, 1, "x"))
    junk = [(1000 + k, prose(rng).replace(" ", "$$$ "), lang, "web", 1, "x") for k, lang in enumerate(["en", "de"] * 5)]
    odd = [(2000, None, "en", "web", 1, "x"), (2001, "", None, None, 1, "x"), (2002, "few words", "zz", "zz", 1, "x"),
           (2003, "again and again it says the same " * 9, "en", "web", None, "x"), (None, prose(rng), "en", "web", 1, "x"),
           (3, rows[3][1], rows[3][2], rows[3][3], 1, "x"), (2004, prose(rng), "only", "one", 1, "x")]
    docs = spark.createDataFrame(rows + junk + odd, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    got = q.verdicts(docs).select("doc.doc_id", "base_failed", "kept").collect()
    assert len(got) == docs.count()
    assert {r.doc_id for r in got if r.base_failed} == {2000, 2001, 2002, 2003}
    assert {r.doc_id for r in got if not r.kept} == {2000, 2001, 2002, 2003} | {r[0] for r in junk}
    good = q.good_documents(docs)
    assert good.columns == ["doc_id", "text", "lang", "source", "n_chars"] and good.count() == 403
    assert q.good_documents(docs.limit(0)).count() == 0


def test_small_sources_take_the_cutoffs_of_their_language(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng), "en", f"site{k % 60}") for k in range(300)]
    rows += [(1000, prose(rng, 120).replace(" ", "$$$ "), "en", "alone"), (1001, prose(rng), "en", "quiet"),
             (1002, prose(rng), "xx", "only")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc.doc_id for r in q.verdicts(docs).where("not kept").collect()} == {1000}


def test_cutoffs_follow_exact_quantiles(spark):
    # Few enough documents that the sketches hold every value.
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(20, 90)) + " #" * rng.randint(0, 9) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, "en", "web", 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    limits = q.cutoffs(q.with_measures(docs, ["lang", "source"])).first()
    for name, column, above, below in (("symbols", 2, 0.1, None), ("word_length", 1, 4.0, 2.0)):
        values = sorted(m[column] / m[0] for m in map(plain_measures, texts))
        low, middle, high = (values[int(np.ceil(share * len(values))) - 1] for share in (0.25, 0.5, 0.75))
        assert limits[f"{name}_max"] == pytest.approx(middle + 6 * (middle - low) + above)
        if below:
            assert limits[f"{name}_min"] == pytest.approx(middle - 6 * (high - middle) - below)
