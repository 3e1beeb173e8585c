import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import space_tokens, words
from sluice.operators import text as ops
from sluice.plans import text as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.word_count, plans.WORD_COUNT_SQL),
    (plans.word_count_containing_e, plans.WORD_COUNT_CONTAINING_E_SQL),
    (plans.frequent_e_words, plans.FREQUENT_E_WORDS_SQL),
    (plans.word_occurrence_rows, plans.WORD_OCCURRENCE_ROWS_SQL),
    (plans.word_count_by_shard, plans.WORD_COUNT_BY_SHARD_SQL),
    (plans.inverted_index, plans.INVERTED_INDEX_SQL),
    (plans.top_words_per_shard, plans.TOP_WORDS_PER_SHARD_SQL),
    (plans.tf_idf, plans.TF_IDF_SQL),
    (plans.heavy_hitter_words, plans.HEAVY_HITTER_WORDS_SQL),
    (plans.bigram_count, plans.BIGRAM_COUNT_SQL),
    (plans.shard_language_mix, plans.SHARD_LANGUAGE_MIX_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_queries_match_sql(spark, data_root, plan, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(plan(spark, root), duck(root), sql)


def lines_df(spark, rows):
    schema = T.StructType([T.StructField("shard", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
    return spark.createDataFrame(rows, schema)


def test_words_split_on_unicode_spaces_and_keep_form(spark):
    line = "There there, café café a　b\tc  d "
    got = spark.createDataFrame([(line,)], "line string").select(words("line").alias("w")).first().w
    assert got == ["There", "there,", "café", "café", "a", "b", "c", "d"]


@pytest.mark.parametrize("line,tokens", [
    ("a b ", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a b", ["", "a", "b"]),
    ("", [""]), ("   ", []), ("1 2 3", ["1", "2", "3"])])
def test_space_tokens_follow_single_space_split(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(space_tokens("line").alias("t")).first().t
    assert got == tokens


def test_small_word_counts(spark):
    df = lines_df(spark, [("s1", 1, "the very best very"), ("s1", 2, "of the times very"),
                          ("s2", 1, ""), ("s2", 2, "   "), ("s2", 3, "Ever EVERY élégie café")])
    counts = {r.word: r.n for r in ops.word_count(df).collect()}
    assert counts["very"] == 3 and counts["the"] == 2 and sum(counts.values()) == 12
    e_words = {r.word for r in ops.word_count_containing(df, "e").collect()}
    assert e_words == {"the", "very", "best", "times", "Ever", "élégie"}
    assert {r.word for r in ops.frequent_words(df, "e", 2).collect()} == {"the", "very"}
    approx = {r.shard: r.n_distinct_est for r in ops.approx_distinct_words_per_shard(df).collect()}
    assert approx == {"s1": 5, "s2": 4}
    empty = lines_df(spark, [("s3", 1, "  ")])
    assert [tuple(r) for r in ops.approx_distinct_words_per_shard(empty).collect()] == [("s3", 0)]


def test_approx_distinct_words_within_bound(spark, sf001):
    got = {r.shard: r.n_distinct_est for r in plans.approx_distinct_words_per_shard(spark, sf001).collect()}
    exact = {r.shard: r.d for r in ops.explode_words(plans._lines(spark, sf001), keep=["shard"])
             .groupBy("shard").agg(F.count_distinct("word").alias("d")).collect()}
    shards = {r.shard for r in plans._lines(spark, sf001).select("shard").distinct().collect()}
    assert set(got) == shards
    for s in shards:
        d = exact.get(s, 0)
        assert abs(got[s] - d) <= 0.05 * d


@pytest.mark.parametrize("mode,want", [
    ("whitespace", {"a": 2, "b": 1}),
    ("space", {"a": 2, "": 2, "b": 1}),
    ("space_keep", {"a": 2, "": 3, "b": 1}),
])
def test_token_modes(spark, mode, want):
    df = lines_df(spark, [("s", 1, "a  b "), ("s", 2, ""), ("s", 3, "a")])
    got = {r.word: r.n for r in ops.word_count(df, mode=mode).collect()}
    assert got == want


def test_stop_words_match_by_core(spark):
    lines = spark.createDataFrame([("a", "The \u201cthe, the\u2019s THE\u2014 \u00c9t\u00e9 e\u0301te\u0301! -- \u2019"), ("b", "  "), ("c", None), (None, "x the")],
                                  "shard string, line string")
    listed = spark.createDataFrame([("the",), ("THE ",), ("\u00e9t\u00e9",), ("--",), (None,)], "word string")
    got = {r.shard: (r.n_words, r.n_stop_words) for r in ops.stop_word_share(lines, listed).collect()}
    assert got == {"a": (8, 4), None: (2, 1)}
