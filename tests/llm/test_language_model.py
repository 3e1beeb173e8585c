import math
import random
from collections import Counter

import pytest

from sluice.llm import language_model as lm


def brute(texts, order, min_count):
    docs = [(t or "").split() for t in texts]
    counts = Counter(tuple(d[k:k + n]) for d in docs for n in range(1, order + 1) for k in range(len(d) - n + 1))
    total = sum(map(len, docs))

    def score(gram):
        if len(gram) == 1:
            return counts[gram] / total
        if counts[gram] >= min_count:
            return counts[gram] / counts[gram[:-1]]
        return 0.4 * score(gram[1:])
    return [(len(d), sum(math.log(score(tuple(d[max(k - order + 1, 0):k + 1]))) for k in range(len(d))) / len(d) if d else None)
            for d in docs]


@pytest.mark.parametrize("order, min_count, segment, bucket", [(3, 2, 1 << 20, 1 << 21), (2, 1, 7, 50), (4, 3, 23, 300)])
def test_scores_equal_brute_force(spark, order, min_count, segment, bucket):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("a b c d e f gg hh".split()) for _ in range(rng.choice([0, 1, 2, 9, 60]))) for _ in range(70)]
    texts += [None, "", "a b c", "a b c", "unique words only here"]
    df = spark.createDataFrame([(k if k % 7 else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    got = sorted((r.doc_id or -1, r.n_words, round(r.score or 0, 9)) for r in
                 lm.fluency(df, order, min_count, segment, bucket).collect())
    want = sorted((k if k % 7 else -1, n, round(s or 0, 9)) for k, (n, s) in enumerate(brute(texts, order, min_count)))
    assert got == want


def test_prose_scores_above_shuffled_prose(spark):
    rng = random.Random(8)
    phrases = ["the cat sat on the mat", "a dog ran over the hill", "we went home at night"]
    texts = [" ".join(rng.choice(phrases) for _ in range(5)) for _ in range(50)]
    mixed = texts[0].split()
    rng.shuffle(mixed)
    df = spark.createDataFrame(list(enumerate(texts + [" ".join(mixed)])), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm.fluency(df).collect()}
    assert min(scores, key=scores.get) == 50


def test_two_words_of_context_count(spark):
    texts = ["red fox runs", "old fox sleeps"] * 20 + ["red fox sleeps"]
    scores = {r.doc_id: r.score for r in lm.fluency(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert scores[40] < min(scores[0], scores[1]) - 0.3


def test_no_documents(spark):
    assert lm.fluency(spark.createDataFrame([], "doc_id long, text string")).count() == 0
