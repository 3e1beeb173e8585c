"""Grouped numeric reductions over a value column.

Every reduction takes ``by`` (grouping columns; empty for the whole table)
and returns one row per group, using the fold's identity for a group
without values (0.0 for sums, 1.0 for products).  NULL values are skipped.
Non-finite values follow IEEE rules.

Order-sensitive reductions (position weights, the sequential product) need
the rows of a group in ``order``.  They never sort a whole group in one
task: rows are cut into blocks of about equal size (see ``in_blocks``), each
block is ordered on its own, and blocks are chained through small per-block summaries
(counts, sums, log-magnitude offsets).  The compensated sum is
exact: every double is split into an exponent bucket and an integer
mantissa, integer mantissas are summed exactly per bucket
with partial aggregation, and only the bounded set of bucket sums of a
group (at most about 300) is combined into a correctly rounded double.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import written

# Exponent bucket width (bits) of the exact sum: a double's mantissa scaled
# into its bucket stays below 2^62, so it fits a BIGINT exactly.
BUCKET_BITS = 7
# Buckets this far apart are combined as decimals.
NEAR_BUCKETS = 6
INF = float("inf")


def _by(by) -> list[str]:
    return list(by or [])


def group_sum(df: DataFrame, x: str, by=None) -> DataFrame:
    """Sum of ``x``; 0.0 without values."""
    by = _by(by)
    return df.groupBy(*by).agg(F.coalesce(F.sum(x), F.lit(0.0)).cast("double").alias("total"))


def group_pair_sums(df: DataFrame, x: str, y: str, by=None) -> DataFrame:
    """Sums of two columns in one pass, NULLs skipped per column."""
    by = _by(by)
    return df.groupBy(*by).agg(F.coalesce(F.sum(x), F.lit(0.0)).cast("double").alias("sum_x"),
                               F.coalesce(F.sum(y), F.lit(0.0)).cast("double").alias("sum_y"))


def group_sum_max(df: DataFrame, x: str, y: str, by=None) -> DataFrame:
    """Sum of ``x`` and maximum of ``y`` (NaN is the largest; -Infinity
    without values)."""
    by = _by(by)
    return df.groupBy(*by).agg(F.coalesce(F.sum(x), F.lit(0.0)).cast("double").alias("sum_x"),
                               F.coalesce(F.max(y), F.lit(-INF)).cast("double").alias("max_y"))


def ieee_ln(x: Column) -> Column:
    """Natural logarithm with IEEE results: ln 0 = -Infinity, ln of a
    negative number or NaN is NaN, ln +Infinity = +Infinity."""
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(x), F.lit(float("nan")))
            .when(x == 0, F.lit(-INF))
            .when(x < 0, F.lit(float("nan")))
            .otherwise(F.ln(x)))


def group_log_sum(df: DataFrame, x: str, by=None) -> DataFrame:
    """Sum of ln x with IEEE contributions; 0.0 without values."""
    by = _by(by)
    return df.groupBy(*by).agg(
        F.coalesce(F.sum(ieee_ln(F.col(x))), F.lit(0.0)).cast("double").alias("log_sum"))


def group_even_square_sum(df: DataFrame, k: str, by=None) -> DataFrame:
    """Exact sum of k * k over even k (0 and negative even values count)."""
    by = _by(by)
    kk = F.col(k)
    return df.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(kk % 2 == 0, kk * kk)), F.lit(0)).cast("bigint")
        .alias("even_square_sum"))


# ---------------------------------------------------------------- blocks

def in_blocks(df: DataFrame, by: list[str], order: str, block: int | None = None) -> DataFrame:
    """Store ``df`` with ``_blk``, which cuts every group into runs of
    consecutive rows.  The runs are the partitions of a range partitioning by
    group and order, so they have about equal numbers of rows however the
    order values are spread; ``block`` sets that number."""
    keys = [*by, order]
    if block is None:
        ranged = df.repartitionByRange(*keys)
    else:
        ranged = df.repartitionByRange(df.count() // block + 1, *keys)
    # Stored, because the ranges are drawn from a sample and could differ when
    # computed again.
    return written(ranged.withColumn("_blk", F.spark_partition_id()), "blocks")


def _blocked(df: DataFrame, x: str, order: str, by: list[str], block: int | None) -> DataFrame:
    """Rows with their block.  Rows with a NULL value stay (they contribute
    nothing) so that every group of the table reaches the final aggregate
    without a join."""
    return in_blocks(df.select(*by, F.col(order).alias("_ord"), F.col(x).alias("_x")), by, "_ord", block)


def _block_offsets(blocks: DataFrame, by: list[str], cols: dict[str, str]) -> DataFrame:
    """For each block, the running totals of ``cols`` over earlier blocks of
    its group.  The window runs over one summary row per block."""
    w = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*by, "_blk", *blocks.columns[len(by) + 1:],
                         *[F.coalesce(F.sum(src).over(w), F.lit(0)).alias(dst)
                           for src, dst in cols.items()])


def position_weighted_sum(df: DataFrame, x: str, order: str, by=None,
                          block: int | None = None) -> DataFrame:
    """Sum of i * x_i, with i counted from 1 in ``order`` within each group.

    A block contributes its local weighted sum plus (rows before it) times
    (its sum), so no group is ever ordered as a whole."""
    by = _by(by)
    rows = _blocked(df, x, order, by, block)
    local = (Window.partitionBy(*by, "_blk").orderBy("_ord", F.col("_x").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_i", F.count("_x").over(local))
    blocks = rows.groupBy(*by, "_blk").agg(
        F.count("_x").alias("_c"), F.sum("_x").alias("_s"),
        F.sum(F.col("_i") * F.col("_x")).alias("_w"))
    blocks = _block_offsets(blocks, by, {"_c": "_before"})
    term = F.col("_w") + F.when(F.col("_before") > 0, F.col("_before") * F.col("_s")).otherwise(0.0)
    return blocks.groupBy(*by).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum(term), F.lit(0.0)).cast("double").alias("weighted_sum"))


def _sign_bit(x: Column) -> Column:
    """True for negative values, -0.0 and -Infinity."""
    return (x < 0) | ((x == 0) & x.cast("string").startswith("-"))


def sequential_product(df: DataFrame, x: str, order: str, by=None,
                       block: int | None = None) -> DataFrame:
    """The left-to-right IEEE product of ``x`` in ``order``, from 1.0.

    While the running product is a normal number, its size is 2^S with S the
    prefix sum of log2|x|, which is computed per block and chained through
    block offsets.  Where S says that the product leaves the normal range
    downwards, each step rounds to fewer digits and their order matters: that
    block is multiplied out row by row, and the series goes on from its
    result.  So a series takes one more round for each block in which its
    product is that small, and none otherwise."""
    keys = _by(by) or ["_all"]
    stored = _blocked(df if by else df.withColumn("_all", F.lit(0)), x, order, keys, block)
    rows, results = stored.withColumn("_replayed", F.lit(False)), []
    while True:
        found = written(_products(rows, keys), "products")
        results.append(found.where("_low IS NULL").select(*keys, "product"))
        low = found.where("_low IS NOT NULL").select(*keys, "_low.*")
        if low.isEmpty():
            break
        in_order = F.array_sort(F.collect_list(F.struct("_ord", F.coalesce("_x", F.lit(1.0)).alias("x"))))
        replayed = written(
            rows.join(low, [*keys, "_blk"]).groupBy(*keys, "_blk")
            .agg(F.max("_ord").alias("_ord"), F.first("_entry").alias("_entry"), in_order.alias("_rows"))
            .select(*keys, "_blk", "_ord", F.aggregate("_rows", F.col("_entry"), lambda p, row: p * row.x).alias("_x")),
            "replayed")
        later = (stored.join(replayed.select(*keys, F.col("_blk").alias("_at")), keys).where("_blk > _at")
                 .select(*stored.columns, F.lit(False).alias("_replayed")))
        rows = later.unionByName(replayed.withColumn("_replayed", F.lit(True)))
    product = reduce(DataFrame.unionAll, results)
    # The whole table is one group; an empty table still gives one row.
    return product if by else product.agg(F.coalesce(F.first("product"), F.lit(1.0)).alias("product"))


def _products(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group its ``product`` or, where the running product first becomes
    smaller than a normal number, ``_low``: that block and the product before
    it.

    Every factor is split exactly into a power of two and a rest near 1, and
    the two parts of S are summed apart, so no digits are lost to large
    exponents.  The first overflow, zero or infinite factor fixes the outcome:
    an infinite product meeting a later zero, or a zero one meeting a later
    infinity, gives NaN; otherwise the sign is the parity of the factors'
    signs."""
    xv = F.col("_x")
    finite_nonzero = F.coalesce(~F.isnan(xv) & (F.abs(xv) != INF) & (xv != 0), F.lit(False))
    power = F.when(finite_nonzero, F.floor(F.log2(F.abs(xv)))).otherwise(F.lit(0))
    half = F.floor(F.col("_pow") / 2)
    rest = F.log2(F.abs(xv) * _pow2(-half) * _pow2(half - F.col("_pow")))
    local = (Window.partitionBy(*by, "_blk").orderBy("_ord")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (rows.withColumn("_pow", power).withColumn("_rest", F.when(finite_nonzero, rest).otherwise(F.lit(0.0)))
            .withColumn("_minus", F.when(_sign_bit(xv), 1).otherwise(0))
            .withColumn("_pow_pre", F.sum("_pow").over(local)).withColumn("_rest_pre", F.sum("_rest").over(local)))
    blocks = rows.groupBy(*by, "_blk").agg(F.sum("_pow").alias("_P"), F.sum("_rest").alias("_R"), F.sum("_minus").alias("_M"))
    offsets = (_block_offsets(blocks, by, {"_P": "_pow_off", "_R": "_rest_off", "_M": "_minus_off"})
               .select(*by, "_blk", "_pow_off", "_rest_off", "_minus_off"))
    rows = rows.join(offsets, [*by, "_blk"])
    exponent = F.col("_pow_off") + F.col("_pow_pre") + F.floor(F.col("_rest_off") + F.col("_rest_pre"))
    kind = (F.when(xv.isNull() | F.isnan(xv), F.lit(None).cast("string"))
            .when(xv == 0, F.lit("zero"))
            .when(F.abs(xv) == INF, F.lit("inf"))
            .when(F.col("_replayed"), F.lit(None).cast("string"))
            .when(exponent >= 1024, F.lit("inf"))
            .when(exponent < -1021, F.lit("low")))
    event = F.struct(F.col("_ord").alias("o"), kind.alias("k"), "_blk", "_pow_off", "_rest_off", "_minus_off")
    per_group = rows.groupBy(*by).agg(
        F.coalesce(F.max(F.isnan(xv)), F.lit(False)).alias("_nan"),
        F.min(F.when(kind.isNotNull(), event)).alias("_event"),
        F.max(F.when(xv == 0, F.col("_ord"))).alias("_last_zero"),
        F.max(F.when(F.abs(xv) == INF, F.col("_ord"))).alias("_last_inf"),
        F.sum("_minus").alias("_minus"), F.sum("_pow").alias("_e_int"), F.sum("_rest").alias("_e_frac"))

    def rebuilt(power: Column, rest: Column, minus: Column) -> Column:
        whole = power + F.floor(rest)
        # Rounded to 45 bits, more than the logarithms keep, so that a product
        # with few digits comes back exactly.
        kept = F.pow(F.lit(2.0), rest - F.floor(rest))
        short = F.floor(kept * _pow2(F.lit(44)) + 0.5) * _pow2(F.lit(-44))
        digits = F.when(short < 2, short).otherwise(kept)
        half = F.floor(whole / 2)
        return F.when(minus % 2 == 1, -digits).otherwise(digits) * _pow2(half) * _pow2(whole - half)

    ev_o, ev_k = F.col("_event.o"), F.col("_event.k")
    negative = F.coalesce(F.col("_minus"), F.lit(0)) % 2 == 1
    product = (F.when(F.col("_nan"), F.lit(float("nan")))
               .when(F.col("_event").isNull(), rebuilt(F.col("_e_int"), F.col("_e_frac"), F.col("_minus")))
               .when((ev_k == "inf") & (F.col("_last_zero") > ev_o), F.lit(float("nan")))
               .when((ev_k == "zero") & (F.col("_last_inf") > ev_o), F.lit(float("nan")))
               .when(ev_k == "inf", F.when(negative, F.lit(-INF)).otherwise(F.lit(INF)))
               .when(negative, F.lit(-0.0))
               .otherwise(F.lit(0.0)))
    entry = rebuilt(F.col("_event._pow_off"), F.col("_event._rest_off"), F.col("_event._minus_off"))
    low = F.when(~F.col("_nan") & (ev_k == "low"), F.struct(F.col("_event._blk").alias("_blk"), entry.alias("_entry")))
    return per_group.select(*by, product.alias("product"), low.alias("_low"))


# ------------------------------------------------------------ exact sums

def _pow2(k: Column) -> Column:
    return F.pow(F.lit(2.0), k.cast("double"))


# Reserved bucket ids for values that are not finite nonzero numbers.
NAN_BUCKET, POS_INF_BUCKET, NEG_INF_BUCKET, ZERO_BUCKET, NULL_BUCKET = -1001, -1002, -1003, -1004, -1005


def _bucket_terms(df: DataFrame, x: str, keys: list[str]) -> DataFrame:
    """Every row as (bucket, integer mantissa).  A finite nonzero x equals
    mantissa * 2^(BUCKET_BITS * bucket - 52) exactly; other values (NaN,
    infinities, zeros, NULL) go to reserved buckets with mantissa 0, so that
    every group appears and its special values are counted in the same
    aggregation."""
    xv = F.col(x)
    e_est = F.greatest(F.floor(F.log2(F.abs(xv))), F.lit(-1022))
    bucket = F.floor((e_est - 1) / F.lit(BUCKET_BITS))
    shift = F.lit(52) - F.lit(BUCKET_BITS) * bucket
    half = F.floor(shift / 2)
    scaled = xv * _pow2(half) * _pow2(shift - half)
    b = (F.when(xv.isNull(), F.lit(NULL_BUCKET))
         .when(F.isnan(xv), F.lit(NAN_BUCKET))
         .when(xv == INF, F.lit(POS_INF_BUCKET))
         .when(xv == -INF, F.lit(NEG_INF_BUCKET))
         .when(xv == 0, F.lit(ZERO_BUCKET))
         .otherwise(bucket))
    finite_nonzero = b >= F.lit(-200)
    m = F.when(finite_nonzero, scaled.cast("bigint")).otherwise(F.lit(0))
    return df.select(*keys, b.cast("int").alias("_b"), m.cast("bigint").alias("_m"))


def _rounded(buckets: list[dict]) -> tuple[int, bool, float]:
    """(values, whether the sum is NaN, the sum) of one group's buckets."""
    counts = {p["_b"]: p["_n"] for p in buckets}
    n = sum(c for b, c in counts.items() if b != NULL_BUCKET)
    if NAN_BUCKET in counts or (POS_INF_BUCKET in counts and NEG_INF_BUCKET in counts):
        return n, True, 0.0
    if POS_INF_BUCKET in counts or NEG_INF_BUCKET in counts:
        return n, False, INF if POS_INF_BUCKET in counts else -INF
    finite = [(int(p["_m"]), BUCKET_BITS * p["_b"] - 52) for p in buckets if p["_b"] > -200]
    base = min((e for _, e in finite), default=0)
    total = sum(m << (e - base) for m, e in finite)
    try:
        return n, False, float(Fraction(total) * Fraction(2) ** base)
    except OverflowError:
        # The exact sum lies beyond the largest double: rounds to infinity.
        return n, False, INF if total > 0 else -INF


@F.arrow_udf(T.StructType().add("n", T.LongType()).add("is_nan", T.BooleanType()).add("total", T.DoubleType()))
def _combined(groups: pa.Array) -> pa.Array:
    columns = zip(*map(_rounded, groups.to_pylist())) if len(groups) else ([], [], [])
    return pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.bool_(), pa.float64()))],
        names=["n", "is_nan", "total"])


def exact_sum(df: DataFrame, x: str, by=None) -> DataFrame:
    """Correctly rounded sum of ``x`` per group, with the count of non-NULL
    values: NaN if a NaN or both infinities occur, else the infinity that
    occurs, else the exact real sum rounded once (0.0 without values).

    One aggregation by (group, bucket) sums the mantissas exactly and counts
    the special values, combining on each task before the shuffle; each
    group then has at most about 300 buckets.  Where they lie close together,
    as in most series, their exact sum is a DECIMAL that Spark rounds once;
    the others are combined in Python, many groups at a time."""
    by = _by(by)
    keys = by or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    # Mantissas are summed in three parts of 21 bits, as long integers: faster
    # than decimals, and exact for up to 2^42 rows.
    low, middle = (F.shiftright("_m", bits).bitwiseAND(F.lit((1 << 21) - 1)) for bits in (0, 21))
    sums = [F.sum(part).cast("decimal(19,0)") for part in (low, middle, F.shiftright("_m", 42))]
    mantissas = sums[0] + sums[1] * F.lit(Decimal(1 << 21)) + sums[2] * F.lit(Decimal(1 << 42))
    buckets = (_bucket_terms(src, x, keys).groupBy(*keys, "_b")
               .agg(mantissas.cast("decimal(38,0)").alias("_m"), F.count(F.lit(1)).alias("_n")))
    b, m = F.col("_b"), F.col("_m")
    finite = b > -200
    groups = buckets.groupBy(*keys).agg(
        F.collect_list(F.struct("_b", "_m", "_n")).alias("_parts"), F.min(F.when(finite, b)).alias("_lowest"),
        F.max(F.when(finite, b)).alias("_highest"), F.max(F.when(finite, F.abs(m))).alias("_largest"),
        F.coalesce(F.max(b.isin(NAN_BUCKET, POS_INF_BUCKET, NEG_INF_BUCKET)), F.lit(False)).alias("_special"),
        F.coalesce(F.sum(F.when(b != NULL_BUCKET, F.col("_n"))), F.lit(0)).alias("_count"))
    # Sums below 10^24, shifted by up to NEAR_BUCKETS buckets, fit a DECIMAL(38,0).
    near = (~F.col("_special") & (F.col("_highest") - F.col("_lowest") <= NEAR_BUCKETS)
            & (F.col("_largest") < F.lit(Decimal(10 ** 24))) & F.col("_lowest").between(-100, 100))
    groups = groups.withColumn("_near", F.coalesce(near, F.lit(False)))
    shifted = F.aggregate(
        "_parts", F.lit(0).cast("decimal(38,0)"),
        lambda total, part: (total + F.when(part._b >= F.col("_lowest"), part._m * _pow2(
            BUCKET_BITS * (part._b - F.col("_lowest"))).cast("decimal(13,0)")).otherwise(F.lit(0))).cast("decimal(38,0)"))
    quick = groups.where("_near").select(
        *keys, F.col("_count").alias("n"), (shifted.cast("double") * _pow2(BUCKET_BITS * F.col("_lowest") - 52)).alias("total"))
    combined = groups.where("NOT _near").select(*keys, _combined("_parts").alias("_sum"))
    # NaN is flagged rather than returned, so that no conversion makes it NULL.
    result = quick.unionByName(combined.select(*keys, "_sum.n", F.when(F.col("_sum.is_nan"), F.lit(float("nan")))
                                               .otherwise(F.col("_sum.total")).alias("total")))
    if by:
        return result
    # The whole table is one group; an empty table still gives one row.
    return result.agg(F.coalesce(F.first("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce(F.first("total"), F.lit(0.0)).alias("total"))
