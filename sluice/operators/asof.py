"""As-of join: for every row, the latest earlier row of another kind.

A window per key would put all rows of a hot key into one task.  Here the rows
are dealt into blocks by ranges of key and order, so a hot key covers many
blocks.  Each block is searched on its own.  Only the first key of a block can
have begun in an earlier one; what it has seen there is carried over, one row
per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import written


def with_latest(rows: DataFrame, by: list[str], order: list[str], value: Column, name: str,
                blocks: int | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the rows with the same
    ``by``, up to and including the row itself in ascending ``order``.

    Columns in ``by`` are not NULL.  Rows that are equal in ``by`` and
    ``order`` should be equal in ``value``.  ``blocks`` defaults to the
    session's shuffle partitions."""
    keys = [*by, *order]
    dealt = rows.repartitionByRange(blocks, *keys) if blocks else rows.repartitionByRange(*keys)
    placed = written(dealt.withColumn("_value", value).withColumn("_block", F.spark_partition_id()), "in-order")
    firsts = placed.groupBy("_block").agg(F.min(F.struct(*by)).alias("key"))
    crossing = F.broadcast(firsts.select("key.*").distinct())  # one row per block at most
    seen = (placed.where(F.col("_value").isNotNull()).join(crossing, by)
            .groupBy(*by, "_block").agg(F.max_by("_value", F.struct(*order)).alias("_seen")))
    starts = firsts.select("key.*", "_block", F.lit(None).cast(placed.schema["_value"].dataType).alias("_seen"))
    earlier = Window.partitionBy(*by).orderBy("_block").rangeBetween(Window.unboundedPreceding, -1)
    carried = (seen.unionByName(starts).withColumn("_carried", F.last("_seen", ignorenulls=True).over(earlier))
               .where(F.col("_carried").isNotNull()).groupBy(*by, "_block").agg(F.first("_carried").alias("_carried")))
    within = Window.partitionBy("_block", *by).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Two blocks at most begin or end with the same key each, so this is one row per block, too.
    return (placed.withColumn("_own", F.last("_value", ignorenulls=True).over(within))
            .join(F.broadcast(carried), [*by, "_block"], "left")
            .select(*rows.columns, F.coalesce("_own", "_carried").alias(name)))
