"""Licence notices and texts inside documents.

Lines and paragraphs are compared with licence templates by the Dice
coefficient over their word pairs, 2 * shared / (pairs of one + pairs of the
other).  A passage of n pairs can only reach a coefficient t with a template
of between n * t / (2 - t) and n * (2 - t) / t pairs, which rules out most
templates, and passages too long or too short for all of them, by length
alone.  The rest meet only the templates with which they share a pair.

Notices inside longer passages are found by windows: every stretch of a
passage that begins and ends with a pair of the template is compared with it.
A stretch that reaches t shares at least t / (2 - t) of the template's pairs,
so it holds one of any set of pairs that leaves out fewer than those.  The same
is true of a whole passage, so only texts and passages that hold a pair of such
a set are searched at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.license_templates import templates
from sluice.llm.tables import read
from sluice.session import shuffles_removed, written

MIN_DICE = 0.8
# Blank lines and lines of comment marks alone.
BREAK = r"\n[\s#*/;%-]*\n"


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Pairs of neighbouring words."""
    first, second = F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1)
    return F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b))


def _passages(docs: DataFrame) -> DataFrame:
    """Lines and paragraphs of several lines, with their words."""
    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", BREAK), lambda p: F.contains(p, F.lit("\n")))
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), F.monotonically_increasing_id().alias("row"),
                        F.size(lines).alias("n_lines"), F.posexplode(F.concat(lines, paragraphs)).alias("passage", "wording"))
            .select("doc_id", "mark", "row", (F.col("passage") >= F.col("n_lines")).alias("several"), "passage",
                    _words(F.col("wording")).alias("words")))


def _needed(min_dice: float) -> Column:
    """Pairs of a template of ``m`` that a passage like it shares at least."""
    return F.ceil(F.col("m") * (min_dice / (2 - min_dice)) - 1e-9).cast("int")


def _telling(postings: DataFrame, min_dice: float) -> list[str]:
    """Pairs of which every passage like a template, or with a stretch like
    it, holds at least one."""
    # Long pairs are rare in other texts.
    longest = (Window.partitionBy("license", "wording").orderBy(F.length("pair").desc(), "pair")
               .rowsBetween(Window.unboundedPreceding, -1))
    left_out = F.coalesce(F.sum("in_template").over(longest), F.lit(0))
    return [r.pair for r in postings.withColumn("longer", left_out).where(F.col("longer") <= F.col("m") - _needed(min_dice))
            .select("pair").distinct().collect()] or [""]


def _holds(words: Column, telling: list[str]) -> Column:
    return F.arrays_overlap(_pairs(words), F.lit(telling))


def _inside(passages: DataFrame, postings: DataFrame, min_dice: float) -> DataFrame:
    """Notices within passages: per passage and licence the best stretch,
    unless one that shares more pairs with another licence overlaps it."""
    wide = (2 - min_dice) / min_dice
    postings = postings.withColumns({"template": F.xxhash64("license", "wording"), "needed": _needed(min_dice)}).drop("wording")

    stretch = ["doc_id", "mark", "row", "several", "passage", "license", "template", "m"]
    hits = (passages
            .select("doc_id", "mark", "row", "several", "passage", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
            .join(F.broadcast(postings), "pair")
            .groupBy(*stretch, "needed").agg(F.sort_array(F.collect_list(F.struct("at", "pair", "in_template"))).alias("hits"))
            .where(F.size("hits") >= F.col("needed")))
    # Only from places after which enough pairs follow closely enough.
    near = F.filter(F.sequence(F.lit(0), F.size("hits") - F.col("needed")), lambda k: (
        F.get("hits", k + F.col("needed") - 1)["at"] < F.get("hits", k)["at"] + F.col("m") * wide))
    ends = (hits.select(*stretch, "hits", F.explode(near).alias("k"))
            .withColumn("start", F.get("hits", F.col("k"))["at"])
            .select(*stretch, "start", F.explode(F.filter(F.expr("slice(hits, k + 1, cast(ceil(m * %r) as int) + 1)" % wide), lambda h: (
                h["at"] < F.col("start") + F.col("m") * wide))).alias("hit"))
            .select(*stretch, "start", "hit.*"))
    place = ["row", "passage", "template", "start"]
    nth = F.row_number().over(Window.partitionBy(*place, "pair").orderBy("at"))
    shared = F.sum((F.col("nth") <= F.col("in_template")).cast("int")).over(Window.partitionBy(*place).orderBy("at"))
    scored = (ends.withColumn("nth", nth).withColumn("shared", shared)
              .withColumn("dice", 2 * F.col("shared") / (F.col("at") - F.col("start") + 1 + F.col("m")))
              .where(F.col("dice") >= min_dice))
    passage = ["doc_id", "mark", "row", "several", "passage"]
    order = F.struct((-F.col("shared")).alias("fewer"), (-F.col("dice")).alias("less"), "license", "start", "at")
    best = scored.groupBy(*passage, "license").agg(F.min(order).alias("best"))
    alone = F.filter("found", lambda a: ~F.exists("found", lambda b: (
        (b < a) & (b["start"] <= a["at"]) & (a["start"] <= b["at"]))))
    return (best.groupBy(*passage).agg(F.collect_list("best").alias("found"))
            .select(*passage, F.explode(alone).alias("best"))
            .select("doc_id", "mark", "several", "passage", F.col("best.license").alias("license"), (-F.col("best.less")).alias("dice")))


def license_notices(docs: DataFrame, known: list[tuple[str, str]] | None = None,
                    min_dice: float = MIN_DICE) -> DataFrame:
    """One row per passage of ``docs`` that matches a template: ``doc_id``,
    the ``passage`` number, the ``license`` most like it and their ``dice``.
    A passage that does not match as a whole has a row for each licence with
    a notice inside it; paragraphs only for licences found neither in a line
    nor in a whole paragraph of the same text.

    Passages are the lines of ``text``, numbered from 0, and after them the
    paragraphs of several lines, which blank lines or lines of comment marks
    alone separate.  ``known`` holds
    (licence, text) templates of two words or more; ties go to the first
    licence by name.  A pair that occurs several times counts as often as
    both sides have it.  A NULL or empty text has no passages, and repeated
    rows give repeated results.  Other columns are not read."""
    spark = docs.sparkSession
    wordings = spark.createDataFrame(known if known is not None else templates(), "license string, wording string")
    postings = (wordings.distinct().withColumn("pairs", _pairs(_words(F.col("wording")))).where(F.size("pairs") > 0)
                .select("license", "wording", F.size("pairs").alias("m"), F.explode("pairs").alias("pair"))
                .groupBy("license", "wording", "m", "pair").agg(F.count(F.lit(1)).alias("in_template")))
    fewest, most = postings.select(F.coalesce(F.min("m"), F.lit(0)), F.coalesce(F.max("m"), F.lit(0))).first()
    narrow, wide = min_dice / (2 - min_dice), (2 - min_dice) / min_dice

    telling = _telling(postings, min_dice)
    docs = written(docs.select("doc_id", "text").where(_holds(_words(F.col("text")), telling)), "texts-with-notices",
                   {"compression": "zstd"})
    passages = _passages(docs).where(_holds(F.col("words"), telling))
    n = F.size("words") - 1
    pairs = (passages.where(n.between(max(fewest * narrow, 1), most * wide))
             .select("doc_id", "mark", "row", "passage", n.alias("n"), F.explode(_pairs(F.col("words"))).alias("pair")))
    # The templates come from the program or its caller, not from data, so
    # they are few enough to send to every task.
    alike = pairs.join(F.broadcast(postings), "pair").where(
        F.col("m").between(F.col("n") * narrow, F.col("n") * wide))
    passage = ["doc_id", "mark", "row", "passage"]
    shared = (alike.groupBy(*passage, "n", "license", "wording", "m", "pair", "in_template")
              .agg(F.least(F.count(F.lit(1)), "in_template").alias("shared")))
    scored = (shared.groupBy(*passage, "n", "license", "wording", "m")
              .agg((2 * F.sum("shared") / (F.col("n") + F.col("m"))).alias("dice")).where(F.col("dice") >= min_dice))
    best = F.min(F.struct((-F.col("dice")).alias("less"), "license"))
    with shuffles_removed(spark):
        whole = written(scored.groupBy(*passage).agg(best.alias("best")).select(
            "doc_id", "mark", "passage", F.col("best.license").alias("license"), (-F.col("best.less")).alias("dice")), "notices")
        inside = written(_inside(passages, postings, min_dice), "notices-inside")
    inside = inside.join(whole.select("mark", "passage").distinct(), ["mark", "passage"], "left_anti")
    in_lines = inside.where(~F.col("several"))
    found = whole.select("mark", "license").union(in_lines.select("mark", "license")).distinct()
    in_paragraphs = inside.where("several").join(found, ["mark", "license"], "left_anti")
    columns = ["doc_id", "passage", "license", "dice"]
    return whole.select(*columns).union(in_lines.select(*columns)).union(in_paragraphs.select(*columns))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents of a data folder."""
    return license_notices(read(spark, root, "documents"))
