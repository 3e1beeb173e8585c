"""From raw documents to token files for training.

Each stage takes the documents that the one before it has kept, as a Parquet
table in the session's shared folder, and returns those it keeps; the last one
returns where each document lies in the token files.

1. Quality rules: documents far from what is usual for their language and
   source go.
2. Near-duplicates: one document of each group stays.
3. Benchmark passages: documents that hold any go.
4. Mixing: all documents stay, stored in an order in which every stretch has
   the target mix of sources.
5. Token files, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import decontamination, mixing, near_duplicates, quality, tables, token_files
from sluice.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_benchmark_passages(docs, tables.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_files.tokenized_in_stored_order(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("mixing sources", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
