import pytest
from pyspark.sql import types as T

from sluice.operators import cities as ops
from sluice.plans import cities as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.parse_city_lines, plans.PARSED_CITY_ROWS_SQL),
    (plans.state_summary, plans.STATE_SUMMARY_SQL),
    (plans.state_code_summary, plans.STATE_CODE_SUMMARY_SQL),
    (plans.big_counties, plans.BIG_COUNTIES_SQL),
    (plans.big_counties_per_state, plans.BIG_COUNTIES_PER_STATE_SQL),
    (plans.zip_count_histogram, plans.ZIP_COUNT_HISTOGRAM_SQL),
    (plans.duplicate_city_ids, plans.DUPLICATE_CITY_IDS_SQL),
    (plans.zip_code_directory, plans.ZIP_CODE_DIRECTORY_SQL),
    (plans.zip_count_disagreements, plans.ZIP_COUNT_DISAGREEMENTS_SQL),
    (plans.city_file_quality, plans.CITY_FILE_QUALITY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_queries_match_sql(spark, data_root, plan, sql, folder):
    root = f"{data_root}/{folder}"
    assert_same(plan(spark, root), duck(root), sql)


def lines_df(spark, lines, file="f.tsv"):
    schema = T.StructType([T.StructField("file", T.StringType()),
                           T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])
    return spark.createDataFrame([(file, i + 1, s) for i, s in enumerate(lines)], schema)


HEADER = "City\tState Abbreviation\tState\tCounty\tPopulation\tZip Codes\tID"


def test_parse_and_summaries_on_small_file(spark):
    # Made-up city file lines with the usual dirt: banner, repeated header,
    # blank and short lines, an extra empty field, a non-numeric population.
    lines = [
        "Source: somewhere", HEADER, "", "   ",
        "Aville\tAA\tAlpha\tNorth\t80000\t10001 10002\t1",
        "Bville\tAA\tAlpha\tNorth\t79999\t10003\t2",
        "Cville\tAA\tAlpha\tNorth\t80000\t\t3\t",
        "Dville\tBB\tBeta\tNorth\tn/a\t20001  20002 \t4",
        "Population City\tBB\tBeta\tNorth\t90000\t20003\t5",
        "Short\tBB\tBeta",
        HEADER,
        "Eville\tbb\tBeta\tSouth\t5\t20004\t5",
    ]
    cities = ops.parse_city_lines(lines_df(spark, lines), keep=["file", "line_no"])
    rows = cities.orderBy("line_no").collect()
    assert [r.city for r in rows] == ["Aville", "Bville", "Cville", "Dville", "Population City", "Eville"]
    assert rows[2].zips is None and rows[3].population is None
    big = {(r.state_abbr, r.county): r.n_big_cities for r in ops.big_counties(cities).collect()}
    assert big == {("AA", "North"): 2}
    hist = {r.zip_count: r.n_cities for r in ops.zip_count_histogram(cities).collect()}
    assert hist == {2: 2, 1: 3, 0: 1}
    codes = {r.state_abbr: tuple(r)[1:] for r in ops.state_code_summary(cities).collect()}
    assert codes == {"AA": (3, 239999, 2), "BB": (2, 90000, 2)}
    quality = ops.city_file_quality(lines_df(spark, lines)).collect()[0]
    assert tuple(quality)[1:] == (12, 2, 1, 2, 1, 6, 1, 1)


def test_population_quantiles_rank_error(spark, sf001):
    got = {r.state: r for r in plans.approx_population_quantiles(spark, sf001).collect()}
    rows = plans.city_rows(spark, sf001).where("state is not null and population is not null")
    by_state = {}
    for r in rows.select("state", "population").collect():
        by_state.setdefault(r.state, []).append(r.population)
    assert set(got) == set(by_state)
    import math
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].n == n
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_zip_counts_by_splitting_rule(spark):
    lists = ["a  b ", "", " ", "a b", "a"]
    lines = lines_df(spark, [f"C\tAA\tAlpha\tNorth\t1\t{zips}\t1" for zips in lists])
    got = ops.zip_count_disagreements(ops.parse_city_lines(lines, keep=["file", "line_no"])).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 2, 3, 4), (2, 0, 1, 1), (3, 0, 0, 2)]
