"""Numeric reductions bound to the ``measurements`` table: readings ``x``,
``y`` and ``k`` of many series, ordered within a series by ``reading_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import numeric as ops
from sluice.sources.tables import read_table

BY = ["series_id"]


def _m(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def group_sum(spark, root):
    return ops.group_sum(_m(spark, root), "x", BY)


def group_product(spark, root):
    return ops.sequential_product(_m(spark, root), "x", "reading_id", BY)


def group_log_sum(spark, root):
    return ops.group_log_sum(_m(spark, root), "x", BY)


def group_pair_sums(spark, root):
    return ops.group_pair_sums(_m(spark, root), "x", "y", BY)


def group_sum_max(spark, root):
    return ops.group_sum_max(_m(spark, root), "x", "y", BY)


def group_even_square_sum(spark, root):
    return ops.group_even_square_sum(_m(spark, root), "k", BY)


def group_position_weighted_sum(spark, root):
    return ops.position_weighted_sum(_m(spark, root), "x", "reading_id", BY).drop("n")


def group_compensated_sum(spark, root):
    return ops.exact_sum(_m(spark, root), "x", BY).drop("n")


def table_compensated_sum(spark, root):
    return ops.exact_sum(_m(spark, root), "x", [])


def table_position_weighted_sum(spark, root):
    return ops.position_weighted_sum(_m(spark, root), "x", "reading_id", [])


GROUP_EVEN_SQUARE_SUM_SQL = """
SELECT series_id, CAST(coalesce(sum(CASE WHEN k % 2 = 0 THEN k * k END), 0) AS BIGINT) AS even_square_sum
FROM measurements GROUP BY series_id
"""
