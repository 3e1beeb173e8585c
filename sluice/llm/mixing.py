"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source's documents are cut into blocks of equal text.  With a weight w
(its share of the mix), block j of a source is released at floor(j / w) and
due at ceil((j + 1) / w), as in proportionate-fair scheduling (Baruah, Cohen,
Plaxton and Varvel, Algorithmica 1996).  Always taking the released block
with the earliest deadline keeps every source within one block of its target
at all times.  Weights are whole numbers of shares, so the pattern repeats
after as many blocks as there are shares; it is worked out once and every
document finds its place by arithmetic.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import DOCUMENTS, read
from sluice.session import written

BLOCK_CHARS = 1 << 16
# Shares of the mix, at least: a source of average weight has no fewer than ten.
SHARES = 1000
SHARES_PER_SOURCE = 10
SLICE_BITS = 12


def pattern(shares: dict[str, int]) -> list[tuple[str, int, int, int, int, int]]:
    """(source, its shares, block, release, deadline, slot) for one period."""
    total = sum(shares.values())
    coming = sorted((j * total // share, -(-(j + 1) * total // share), source, share, j)
                    for source, share in shares.items() for j in range(share))
    out, ready, at = [], [], 0
    for slot in range(total):
        while at < total and coming[at][0] <= slot:
            release, deadline, source, share, j = coming[at]
            heapq.heappush(ready, (deadline, source, share, j, release))
            at += 1
        deadline, source, share, j, release = heapq.heappop(ready)
        out.append((source, share, j, release, deadline, slot))
    return out


def tempered_shares(sizes: DataFrame, exponent: float = 0.5, shares: int | None = None,
                    max_sources: int | None = None) -> dict[str, int]:
    """Shares in proportion to the size of a source to the power ``exponent``:
    1 keeps the natural mix, 0 weighs all alike.  Every source gets shares of
    its own, and their number grows with the number of sources.  With
    ``max_sources`` only the largest do, and the others are one pool, ``*``.
    ``sizes`` has columns ``pool`` and ``chars``."""
    largest = sizes.orderBy(F.col("chars").desc(), "pool")
    top = (largest if max_sources is None else largest.limit(max_sources)).collect()
    weight = {r.pool: max(r.chars, 1) ** exponent for r in top}
    rest = (sizes.select(F.sum("chars")).first()[0] or 0) - sum(r.chars for r in top)
    if rest > 0:
        weight["*"] = rest ** exponent
    unit = sum(weight.values()) / (shares or max(SHARES, SHARES_PER_SOURCE * len(weight)))
    return {pool: max(round(w / unit), 1) for pool, w in weight.items()} or {"*": 1}


def schedule(docs: DataFrame, weights: dict[str | None, int] | None = None,
             block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place every row of ``docs`` in the mix: its columns and ``pool``,
    ``block``, ``release``, ``deadline``, ``slot`` and ``within``, the
    characters before it in its block.  The mix is the order of (slot,
    within, doc_id).

    ``weights`` gives the shares of sources (None for rows without one);
    sources that it does not name share one part.  Without it the shares
    follow the square root of each source's size.  Within a source, documents
    come in the order of a hash of id and text.  An empty or NULL text takes
    up one character.  All rows are placed: once a source has run out, its
    slots stay empty and the others keep their proportions."""
    # The pool is the source, told apart from a missing one and from the rest.
    pool = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), F.col("source")))
    mark = F.xxhash64("doc_id", "text")
    sized = docs.select(*DOCUMENTS).withColumns({
        "pool": pool, "mark": mark, "slice": F.shiftrightunsigned(mark, 64 - SLICE_BITS),
        "chars": F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1)).cast("bigint")})
    per_slice = written(sized.groupBy("pool", "slice").agg(F.sum("chars").alias("size")), "slices")
    if weights is None:
        shares = tempered_shares(per_slice.groupBy("pool").agg(F.sum("size").alias("chars")))
    else:
        shares = {"-" if source is None else f"={source}": n for source, n in weights.items()} | {"*": 1}
    own = F.broadcast(docs.sparkSession.createDataFrame([s for s in shares.items() if s[0] != "*"], "pool string, own bigint"))

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(own, "pool", "left").withColumns({
            "pool": F.when(F.col("own").isNull(), F.lit("*")).otherwise(F.col("pool")),
            "own": F.coalesce("own", F.lit(shares.get("*", 1)))})

    # Running size of each pool in hash order: first over slices of the hash
    # range and then within a slice, so that no source passes through one task.
    earlier = Window.partitionBy("pool").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (named(per_slice).groupBy("pool", "slice").agg(F.sum("size").alias("size"))
               .select("pool", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))
    before = Window.partitionBy("pool", "slice").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("chars").over(before), F.lit(0))
    placed = (named(sized).join(offsets, ["pool", "slice"]).withColumn("start", start)
              .withColumns({"block": F.expr(f"start div {block_chars}"), "within": F.expr(f"start % {block_chars}")}))

    total = sum(shares.values())
    # One row per share.
    one_period = F.broadcast(docs.sparkSession.createDataFrame(
        pattern(shares), "pool string, share bigint, turn bigint, r bigint, d bigint, s bigint"))
    placed = placed.withColumn("turn", F.col("block") % F.col("own"))
    period = F.expr("block div share") * total
    return placed.join(one_period, ["pool", "turn"]).select(
        *DOCUMENTS, "pool", "block", (period + F.col("r")).alias("release"), (period + F.col("d")).alias("deadline"),
        (period + F.col("s")).alias("slot"), "within")


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` stored in the order of the mix: written to files,
    they can be read from the first to the last."""
    order = ["slot", "within", "doc_id"]
    return schedule(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(*DOCUMENTS)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Places of the documents of a data folder in a mix by source."""
    return schedule(read(spark, root, "documents")).select(
        "doc_id", "source", "block", "release", "deadline", "slot", "within")
