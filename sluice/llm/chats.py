"""Chat transcripts for training, from logs that grew turn by turn.

A chat service often logs a conversation again after every turn, under a new
id each time, so most logs are the beginning of a longer one.  Each turn gets
a hash of everything up to it; a log whose last hash occurs inside a longer
log is a snapshot of it and is dropped, and of equal logs the one with the
smallest id stays.  Only the remaining logs are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn its ``position`` from 1 on and the ``prefix`` hash of all
    turns up to it: two 64-bit values, each the exclusive or of one hash per
    (position, role, text).  ``n_turns`` is the length of the whole log."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.withColumn("position", F.row_number().over(order))
    # NULL is skipped by the hash function, so its place is hashed as well.
    parts = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = numbered.withColumns({"h1": F.xxhash64(*parts), "h2": F.xxhash64(F.lit(1), *parts)})
    return hashed.select(
        "conv_id", "position", "role", "text",
        F.struct(F.bit_xor("h1").over(so_far).alias("a"), F.bit_xor("h2").over(so_far).alias("b")).alias("prefix"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"))


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a turn marker."""
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", " ")))
    return text


def longest_chats(conversations: DataFrame) -> DataFrame:
    """One row per remaining log: ``conv_id``, ``n_turns`` and the rendered
    ``text``, each turn between markers with its role on the first line.

    Turns are ordered by ``turn``, those without a number last, and ties by
    role and text.  A row repeated in all four columns is one turn.  A NULL
    role is written as ``unknown`` and a NULL text as empty; rows without a
    ``conv_id`` form one log.  Other columns are not read."""
    turns = prefix_hashes(conversations.select("conv_id", "turn", "role", "text").distinct())
    at = ["position", "prefix"]
    inside = turns.where(F.col("position") < F.col("n_turns")).select(*at).distinct()
    whole = (turns.where(F.col("position") == F.col("n_turns")).groupBy(*at)
             .agg(F.min(F.struct(F.col("conv_id").isNull(), "conv_id")).alias("first")))
    kept = whole.join(inside, at, "left_anti").select(F.col("first.conv_id").alias("kept"))
    marked = F.concat(F.lit(TURN_START), _plain(F.coalesce("role", F.lit("unknown"))), F.lit("\n"),
                      _plain(F.coalesce("text", F.lit(""))), F.lit(TURN_END + "\n"))
    return (turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")
            .groupBy("conv_id")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("position", marked.alias("marked")))).alias("turns"))
            .select("conv_id", "n_turns", F.array_join("turns.marked", "").alias("text")))


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """The longest logs of the conversations of a data folder, rendered."""
    return longest_chats(read(spark, root, "conversations"))
