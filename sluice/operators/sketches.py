"""Distinct counts from mergeable HyperLogLog sketches.

Each task folds its rows into one small sketch per group and the sketches are
merged after the shuffle, so a group costs the same however many rows it
holds.  The sketch lists values while they are few and is then exact; a full
one has a relative standard error of about 1.04 / sqrt(2^lg_k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, keys: list[str], col: str, out: str, lg_k: int = 14) -> DataFrame:
    """Per group of ``keys`` (NULL keys form a group): the number of distinct
    non-NULL ``col`` values, estimated by a sketch of 2^``lg_k`` registers."""
    return (df.groupBy(*keys).agg(F.hll_sketch_agg(col, lg_k).alias("_sketch"))
            .select(*keys, F.hll_sketch_estimate("_sketch").alias(out)))
