"""Several tables published in one step.

A load writes its tables into a folder of its own and then names that folder in
a small marker file.  Readers follow the newest marker, so they see either all
tables of a load or none.  A load that was stopped has no marker: its folder is
never read, and the next run writes a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def fingerprint(*tables: DataFrame) -> str:
    """A name for the rows of some tables, whatever their order and files."""
    parts = []
    for table in tables:
        hashes = table.select(F.xxhash64(*table.columns, *(F.col(c).isNull() for c in table.columns)).cast("decimal(38,0)").alias("h"))
        n, total = hashes.select(F.count("*"), F.coalesce(F.sum("h"), F.lit(0))).first()
        parts += [str(n), str(total)]
    return uuid.uuid5(uuid.NAMESPACE_OID, " ".join(parts)).hex


def current_load(spark: SparkSession, target: str) -> tuple[int, str, str] | None:
    """Number, fingerprint and folder of the newest published load."""
    pattern, fs = _files(spark, f"{target}/*.published")
    names = [status.getPath().getName().removesuffix(".published").split("-") for status in fs.globStatus(pattern) or []]
    if not names:
        return None
    number, print_, folder = max(names)
    return int(number), print_, f"{target}/{folder}"


def publish(tables: dict[str, DataFrame], target: str, print_: str) -> None:
    """Write ``tables`` and publish them together under ``target``, unless
    the newest load already has the fingerprint ``print_``.  One load at a
    time may run for a target."""
    spark = next(iter(tables.values())).sparkSession
    newest = current_load(spark, target)
    if newest and newest[1] == print_:
        return
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{target}/{folder}/{name}")
    marker, fs = _files(spark, f"{target}/{(newest[0] if newest else 0) + 1:012d}-{print_}-{folder}.published")
    fs.create(marker, False).close()


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the newest published load."""
    newest = current_load(spark, target)
    if newest is None:
        raise FileNotFoundError(f"nothing is published under {target}")
    return spark.read.parquet(f"{newest[2]}/{name}")
