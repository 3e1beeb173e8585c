import os
import random

import pytest

from sluice.llm import token_counts as tc

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    rng = random.Random(5)
    alphabets = ["the of and thing ", "a", "ab", "漢字かな ", " \n\t", "0123456789", "é́\U0001F600x ", "<s></s> <0x41>▁ "]
    for alphabet in alphabets + ["".join(alphabets)]:
        for size in (1, 40, 41, 300, 2000):
            yield "".join(rng.choice(alphabet) for _ in range(size))
    yield "aaaaaaa" * 100 + " end"
    yield "no spaces" + "=" * 1000


def test_chunked_counts_equal_whole_counts(library):
    for text in odd_texts():
        for chunk, overlap in ((20, 5), (64, 16), (500, 1)):
            if len(text) > chunk:
                assert tc._count_chunked(library, text, chunk, overlap) == len(library.encode(text)), text[:80]


def test_counts_of_rows(spark, library):
    texts = list(odd_texts()) + ["", None, "same", "same"]
    docs = spark.createDataFrame([(i if i % 5 else None, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens long")
    got = sorted(((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in
                  tc.count_tokens(docs, MODEL, limit=100, chunk_chars=200).collect()))
    want = []
    for i, t in enumerate(texts):
        n = len(library.encode(t or ""))
        want.append((i if i % 5 else -1, len((t or "").encode()), n, n > 100))
    assert got == sorted(want)
    assert tc.count_tokens(docs.limit(0), MODEL).count() == 0
