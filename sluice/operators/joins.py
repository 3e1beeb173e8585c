"""Join helpers: hot keys split from the rest, and joins where missing keys match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys joined by broadcast; any other key then holds at most this share of the rows.
HOT_KEYS = 10_000


def join_counted(rows: DataFrame, groups: DataFrame, on: list[str], count: str,
                 hot_keys: int = HOT_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and in
    ``count`` the number of rows of that key.

    Spark cannot split a skewed partition when one side of the join is an
    aggregate on the join key.  Here the ``hot_keys`` most frequent keys are
    broadcast, so their rows stay where they are; every remaining key holds
    less than 1/``hot_keys`` of all rows and joins by shuffle.  ``rows`` is
    read twice and should be a stored table or cheap to compute.  NULL keys
    match nothing."""
    hot = groups.orderBy(F.col(count).desc(), *on).limit(hot_keys)
    near = rows.join(F.broadcast(hot), on)
    far = (rows.join(F.broadcast(hot.select(*on)), on, "left_anti")
           .join(groups, on))
    return near.unionByName(far)


def with_match_key(df: DataFrame, col: str, prefix: str = "_k") -> DataFrame:
    """Add a two-column join key under which NULL equals NULL: a missing id
    gets the sentinel (true, '') that no present id can take."""
    return (df.withColumn(f"{prefix}_missing", F.col(col).isNull())
            .withColumn(f"{prefix}_id", F.coalesce(F.col(col), F.lit(""))))


def join_matching_missing(left: DataFrame, right: DataFrame, col: str,
                          how: str = "inner") -> DataFrame:
    """Equi-join on ``col`` where missing ids on both sides match each other.
    ``col`` is taken from the left side."""
    lk = with_match_key(left, col, "_l")
    rk = with_match_key(right.withColumnRenamed(col, "_right_" + col), "_right_" + col, "_r")
    cond = (F.col("_l_missing") == F.col("_r_missing")) & (F.col("_l_id") == F.col("_r_id"))
    joined = lk.join(rk, cond, how)
    return joined.drop("_l_missing", "_l_id", "_r_missing", "_r_id", "_right_" + col)
