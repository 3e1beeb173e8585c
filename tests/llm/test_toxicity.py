import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sluice.llm import toxicity as tox


def brute_ratio(texts, word, order):
    """The log-likelihood ratio of a word, straight from the two models' definition."""
    counts, shared = [Counter(), Counter()], defaultdict(set)
    for text, label in texts:
        for w in set(tox.words(text)):
            m = f"^{w}$"
            counts[label].update(m[max(k - order, 0):k] for k in range(2, len(m) + 1))
    for gram in counts[0] | counts[1]:
        for k in range(len(gram) - 1):
            shared[gram[k + 1:]].add(gram[k])
    letters = sum(len(ending) == 1 for ending in shared)

    def low(ending):
        if not ending:
            return 1 / letters
        beside = [len(v) for e, v in shared.items() if len(e) == len(ending) and e[:-1] == ending[:-1]]
        if not beside:
            return low(ending[1:])
        own = max(len(shared.get(ending, ())) - tox.DISCOUNT, 0)
        return (own + tox.DISCOUNT * len(beside) * low(ending[1:])) / sum(beside)

    def p(label, gram):
        beside = [n for g, n in counts[label].items() if g[:-1] == gram[:-1]]
        if not beside:
            return low(gram[1:])
        spared = sum(min(n, tox.TEXT_DISCOUNT) for n in beside)
        return (max(counts[label][gram] - tox.TEXT_DISCOUNT, 0) + spared * low(gram[1:])) / sum(beside)

    m = f"^{word}$"
    grams = [m[max(k - order, 0):k] for k in range(2, len(m) + 1)]
    return sum(math.log(p(1, g) / p(0, g)) for g in grams)


@pytest.mark.parametrize("order", [2, 4])
def test_word_ratios_equal_brute_force(spark, order):
    rng = random.Random(order)
    texts = [(" ".join("".join(rng.choice("abé") for _ in range(rng.randint(1, 5))) for _ in range(12)), rng.random() < 0.4)
             for _ in range(30)]
    table = tox.word_texts(spark.createDataFrame([(t, int(y)) for t, y in texts], "text string, toxic int"))
    model = tox.letter_model(table, order).toPandas().sort_values("key")
    ratios = tox.WordRatios(model.key.to_numpy(), model.ratio.to_numpy(), order)
    new = ["a", "abéab", "bbbbb", "éa", "aaéé"]
    ratios.learn(new)
    for word in new:
        assert ratios.known[word] == pytest.approx(brute_ratio(texts, word, order), abs=1e-6)


def made_up(rng, n, insult=0.0):
    """Invented sentences; some carry invented insults in several forms."""
    words = ["".join(rng.choice(["la", "mo", "ti", "re", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(rng.choice(["zarg", "zargen", "vrixo"]) + rng.choice(["", "s", "ly"]) if rng.random() < insult else w for w in words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(k, made_up(rng, rng.randint(20, 300), 0.08 * (k % 6 == 0)), int(k % 6 == 0), "x") for k in range(900)]
    rows += [(900, None, 0, None), (901, "", 0, "x"), (902, "1 2 !!", 0, "x"), (None, rows[1][1], 0, "x"), (7, rows[7][1], 0, "x"),
             (903, "la mo " * 50_000, 0, "x")]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id long, text string, score string")
    learnt = [(i, y, 0.0) for i, _, y, _ in rows[:900] if zlib.crc32(str(i).encode()) % 5] + [(None, 1, 0.0), (5, None, 0.0)]
    got = tox.toxicity(docs, spark.createDataFrame(learnt, "doc_id long, toxic int, score double")).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all() and ((got.score >= 0.5) == (got.predicted == 1)).all()
    wrong = [i for i, p in zip(got.doc_id, got.predicted) if p != (i < 900 and i % 6 == 0) and zlib.crc32(str(int(i or 0)).encode()) % 5 == 0]
    assert len(wrong) <= 3
    assert not got.predicted[got.doc_id >= 900].any()


def test_one_class_no_labels_no_documents(spark):
    docs = spark.createDataFrame([(1, "la mo"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert all(r.predicted in (0, 1) for r in tox.toxicity(docs, labels).collect())
    assert [r.score for r in tox.toxicity(docs, labels.limit(0)).collect()] == [0.5, 0.5]
    assert tox.toxicity(docs.limit(0), labels).count() == 0


def test_curve_exists_for_separable_labels():
    slope, intercept = tox.logistic_curve(np.array([0.0, 0.1, 2.0, 2.1]), np.array([0.0, 0, 1, 1]))
    assert slope > 0 and slope * 0.1 + intercept < 0 < slope * 2 + intercept
