import random
from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import mixing


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_no_source_strays_a_whole_block(parts):
    shares = {str(k): n for k, n in enumerate(parts)}
    total, seen = sum(parts), Counter()
    for source, share, j, release, deadline, slot in mixing.pattern(shares):
        assert seen[source] == j and release <= slot < deadline
        seen[source] += 1
        for s, n in shares.items():
            assert abs(seen[s] - Fraction(n * (slot + 1), total)) < 1
    assert seen == shares


def made_up(spark):
    rng = random.Random(6)
    rows = [(k, "x" * rng.choice([0, 5, 40, 300]), "en", rng.choice(["big"] * 6 + ["a", "b", None, "=a", "*"]), 1, 0)
            for k in range(600)]
    rows += [(None, "y" * 50, None, "a", None, 0), (None, None, None, None, None, 0), (3, rows[3][1], "en", rows[3][3], 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, slot int"), rows


def test_every_row_has_its_place(spark):
    docs, rows = made_up(spark)
    placed = mixing.schedule(docs, {"big": 3, "a": 2, None: 1}, block_chars=100).collect()
    assert Counter(r.doc_id for r in placed) == Counter(r[0] for r in rows)
    pools = {}
    for r in placed:
        pools.setdefault(r.pool, []).append((r.block * 100 + r.within, max(len(r.text or ""), 1)))
        assert r.release <= r.slot < r.deadline
    assert set(pools) == {"=big", "=a", "-", "*"}
    for own in pools.values():
        at = 0
        for start, size in sorted(own):
            assert start == at
            at += size
    slots = {(r.slot, r.pool, r.block) for r in placed}
    assert len({s for s, _, _ in slots}) == len(slots)


def test_shares_follow_the_data(spark):
    docs, _ = made_up(spark)
    sizes = spark.createDataFrame([(f"s{k}", 100 - k) for k in range(30)] + [("huge", 10_000)], "pool string, chars long")
    shares = mixing.tempered_shares(sizes, 1.0, shares=100, max_sources=5)
    assert len(shares) == 6 and shares["huge"] > shares["*"] > shares["s0"] >= 1
    assert mixing.schedule(docs.limit(0)).count() == 0


def test_each_of_many_sources_has_its_own_places(spark):
    rows = [(k, "x" * 100, "en", f"site{k % 700}", 100) for k in range(1400)]
    placed = mixing.schedule(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
                             block_chars=100).collect()
    assert {r.pool for r in placed} == {f"=site{k}" for k in range(700)}
    assert len({r.slot for r in placed}) == 1400 and all(r.release <= r.slot < r.deadline for r in placed)


def test_files_keep_the_order(spark, tmp_path):
    docs, _ = made_up(spark)
    docs = docs.where("doc_id != 3")
    mixing.mixed(docs).write.parquet(str(tmp_path / "mix"))
    stored = spark.read.parquet(str(tmp_path / "mix")).selectExpr("doc_id", "_metadata.file_name f", "_metadata.row_index i")
    want = mixing.schedule(docs).orderBy("slot", "within", "doc_id")
    assert [r.doc_id for r in stored.orderBy("f", "i").collect()] == [r.doc_id for r in want.collect()]
