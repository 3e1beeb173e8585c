import os
import random

import corpus_pipeline as cp
from sluice.llm import mixing, tables, token_files


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    passage = prose(rng, 12)
    rows = [(k, prose(rng, rng.choice([80, 200])), "en", rng.choice(["a", "a", "b", None]), None) for k in range(200)]
    rows += [(300, rows[0][1] + " tail", "en", "b", 1), (301, f"{prose(rng, 50)} {passage} {prose(rng, 50)}", "en", "a", 1),
             (302, "$$$ ".join(prose(rng, 90).split()), "en", "a", 1), (303, None, None, None, None), (304, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens = cp.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r.doc_id for r in tokens} == set(range(200))
    kept = docs.where("doc_id < 200")
    mix = [r.doc_id for r in mixing.schedule(kept).orderBy("slot", "within", "doc_id").collect()]
    assert [r.doc_id for r in tokens] == mix


def test_stages_on_odd_and_empty_documents(spark, odd):
    docs = tables.read(spark, odd, "documents")
    for some in (docs, docs.limit(0)):
        for _, stage in cp.STAGES[:-1]:
            out = stage(spark, some, odd)
            assert out.columns == tables.DOCUMENTS and out.count() <= some.count()
        assert cp.STAGES[-1][1](spark, some, odd).count() == some.count()


def test_rows_without_files_are_ordered_by_id(spark):
    docs = spark.createDataFrame([(k, "a b") for k in (3, 1, 2)], "doc_id long, text string")
    got = token_files.tokenized_in_stored_order(docs).orderBy("start").collect()
    assert [r.doc_id for r in got] == [1, 2, 3] and os.environ["TOKENIZER_DIR"]
