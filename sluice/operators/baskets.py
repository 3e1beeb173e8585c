"""Products that are bought together, in sets of any size."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import written


def frequent_sets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Every set of codes that at least ``min_baskets`` baskets hold: ``items``
    in ascending order and ``n``.  ``lines(invoice_no, stock_code)`` may repeat.

    Codes on too few lines are removed first, so a basket that is collected
    holds common codes only, and there are at most as many of those as an
    average basket has lines, over the minimum share.  Then pairs are counted,
    and a code leaves the baskets where it forms no frequent pair (after Park
    et al., "An effective hash-based algorithm for mining association rules",
    SIGMOD 1995): it is in no larger frequent set there.  Only what remains is
    searched for larger sets."""
    common = lines.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets).select("stock_code")
    baskets = written(lines.join(F.broadcast(common), "stock_code", "left_semi").groupBy("invoice_no")
                      .agg(F.collect_set("stock_code").alias("items")), "baskets")
    # A code paired with itself gives its own number of baskets.
    pairs = written(baskets.select("items", F.explode("items").alias("a")).select("a", F.explode("items").alias("b")).where("a <= b")
                    .groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets), "pairs")
    single = pairs.where("a = b").select(F.array("a").alias("items"), "n")
    partners = (pairs.where("a <> b").select("a", "b").unionAll(pairs.where("a <> b").select("b", "a"))
                .groupBy("a").agg(F.collect_list("b").alias("partners")))
    kept = written(baskets.select("invoice_no", "items", F.explode("items").alias("a")).join(F.broadcast(partners), "a")
                   .where(F.arrays_overlap("items", "partners")).groupBy("invoice_no").agg(F.collect_list("a").alias("items"))
                   .select("items"), "paired")
    n = kept.count()
    if not n:
        return single
    # Half a basket below the minimum: no rounding of the share can move the bound.
    model = FPGrowth(itemsCol="items", minSupport=max(min_baskets - 0.5, 0.0) / n).fit(kept)
    return single.unionAll(model.freqItemsets.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), F.col("freq").alias("n")))


def association_rules(retail: DataFrame, min_support: float = 0.02, min_confidence: float = 0.5) -> DataFrame:
    """Rules "baskets with ``antecedent`` usually hold ``consequent`` too".

    A basket is the set of stock codes of an invoice that is no cancellation.
    ``n_invoices`` baskets hold antecedent and consequent, at least
    ``min_support`` of all baskets; ``confidence`` is their share among those
    that hold the antecedent, at least ``min_confidence``; ``lift`` compares it
    with the consequent's share of all baskets.  Repeated lines and quantities
    do not matter, and lines without a code only count as part of a basket."""
    lines = retail.where(~F.col("invoice_no").startswith("C")).select("invoice_no", "stock_code")
    n = lines.select(F.count_distinct("invoice_no")).first()[0]
    least = max(ceil(Fraction(str(min_support)) * n), 1)
    sets = written(frequent_sets(lines.where(F.col("stock_code").isNotNull()), least), "frequent-sets")
    whole = (sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", F.col("n").alias("n_invoices")))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    return (whole.join(sets.select(F.col("items").alias("antecedent"), "n"), "antecedent").join(alone, "consequent")
            .withColumn("confidence", F.col("n_invoices") / F.col("n"))
            .where(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "n_invoices", "confidence",
                    (F.col("confidence") * n / F.col("n_consequent")).alias("lift")))
