import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import token_files as tf

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=700))
def test_packed_ids_come_back(ids):
    payload = tf.pack(np.array(ids, dtype=np.uint64))
    assert tf.unpack(payload).tolist() == ids
    assert tf.unpack(payload, 1, 2).tolist() == ids[tf.BLOCK:2 * tf.BLOCK] if len(ids) > tf.BLOCK else True


def test_packing_is_compact():
    ids = np.random.default_rng(3).integers(0, 1 << 10, 100_000)
    assert len(tf.pack(ids)) < 1.5 * len(ids)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(TOKENIZER)


@settings(max_examples=150, deadline=None)
@given(text=st.one_of(
    st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aAs'’ \t\n ́İΣςéÅ<|endoftext|>1९")), max_size=60),
    st.text(st.sampled_from("abcxyzXéÿß., "), max_size=200)))
def test_remembered_pieces_give_the_ids_of_whole_texts(library, text):
    encoder = tf._encoder(open(TOKENIZER, encoding="utf-8").read())
    texts = [text, None, f"{text}<|endoftext|>{text} it's {text}", ""]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_forgets_when_full():
    encoder = tf.ChunkEncoder(open(TOKENIZER, encoding="utf-8").read(), max_chunks=3)
    first = encoder.encode(["one two three"])[0].tolist()
    assert len(encoder.encode(["four five six seven"])[0]) and encoder.encode(["one two three"])[0].tolist() == first


def test_token_files_round_trip(spark, library, tmp_path):
    texts = {5: "Some words, here.", -2: "", 9: None, 7: "x " * 3000, 8: "x " * 3000, 11: "été 42"}
    rows = [(k, v, "extra", 1) for k, v in texts.items()] + [(None, "no id", None, 2), (5, "Some words, here.", "again", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, shard int")
    tf.write_token_files(docs, str(tmp_path / "t"), TOKENIZER, segment_tokens=50)
    got = sorted(tf.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, -2, 5, 5, 7, 8, 9, 11]
    start = 0
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    digests = {r.start: r.ids_crc32 for r in tf.token_digests(docs, TOKENIZER).collect()}
    assert digests == {r.start: zlib.crc32(r.ids) for r in got}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert tf.token_digests(empty, TOKENIZER).count() == 0


def test_last_text_fills_its_batch(monkeypatch):
    monkeypatch.setattr(tf, "BATCH_CHARS", 5)
    with open(TOKENIZER) as file:
        encoder = tf.ChunkEncoder(file.read(), 100)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["a", "five words are in here"]})
    assert [doc_id for doc_id, _ in tf.encoded_documents(iter([batch]), encoder)] == [1, 2]
    assert list(tf.encoded_documents(iter([]), encoder)) == []
