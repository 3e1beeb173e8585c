"""Command-line runner: compute an analysis over a data folder and write it
in the format it publishes.

    python -m sluice.jobs ANALYSIS --data DATA_FOLDER --out OUTPUT_PATH

``--list`` prints the analyses.  Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import cities, flights, graphs, models, numeric, orders, retail, streaming, text
from sluice.operators import mixed
from sluice.session import build_session
from sluice.sinks import writers
from sluice.sources.tables import INPUT_FORMAT_CONF, read_table
from sluice.streaming.jobs import ingest_order_files

Plan = Callable[[SparkSession, str], DataFrame]
Writer = Callable[[DataFrame, str], None]


def _keyed(key: str, *values: str, partitions: int = 4) -> Writer:
    return lambda df, path: writers.write_keyed_json(df, path, key, list(values), partitions)


def _tuples(key: str, *values: str, overwrite: bool = True) -> Writer:
    return lambda df, path: writers.write_tuple_text(df, path, key, list(values), overwrite)


def _split_mixed(spark: SparkSession, data: str, path: str) -> None:
    for kind, table in mixed.split_mixed_records(read_table(spark, data, "mixed_lines")).items():
        writers.write_table(table, f"{path.rstrip('/')}/{kind}")


# Output format of each analysis that publishes one; the rest write Parquet.
OUTPUTS: dict[str, Writer] = {
    "word_count": _tuples("word", "n", overwrite=False),
    "word_count_containing_e": _tuples("word", "n"),
    "state_summary": _keyed("state", "n_cities", "total_population", "max_zips"),
    "state_code_summary": writers.write_csv,
    "big_counties_per_state": _keyed("state_abbr", "n_big_counties"),
    "solo_booking_fraction": _keyed("origin", "solo_fraction"),
    "airport_imbalance": _keyed("airport", "total_out", "total_in"),
    "customers_per_country": _tuples("country", "n_customers"),
    "spend_by_country": writers.write_csv,
    "mixed_dump_spend_by_customer": _keyed("customer_id", "total_spent"),
    "invoice_amount": _tuples("invoice_no", "amount"),
    "invoice_quantity_amount": _keyed("invoice_no", "total_quantity", "amount", partitions=4),
}

def _is_plan(fn) -> bool:
    try:
        return list(inspect.signature(fn).parameters) == ["spark", "root"]
    except (TypeError, ValueError):
        return False


ANALYSES: dict[str, Plan] = {}
for module in (cities, flights, graphs, models, numeric, orders, retail, streaming, text):
    for name in dir(module):
        fn = getattr(module, name)
        if (not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                and _is_plan(fn)):
            ANALYSES.setdefault(name, fn)


def run(spark: SparkSession, analysis: str, data: str, out: str | None) -> DataFrame:
    df = ANALYSES[analysis](spark, data)
    if out:
        if analysis == "split_mixed_records":
            _split_mixed(spark, data, out)
        else:
            OUTPUTS.get(analysis, writers.write_table)(df, out)
    return df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("--data", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="output path")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--checkpoint", help="checkpoint folder of ingest_order_files")
    parser.add_argument("--input-format", default="parquet", choices=["parquet", "csv", "tsv"],
                        help="how the input tables are stored (default: one Parquet table each)")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    args = parser.parse_args(argv)
    if args.list or not args.analysis:
        print("\n".join(sorted([*ANALYSES, "ingest_order_files"])))
        return
    spark = build_session(args.master) if args.master else build_session()
    spark.conf.set(INPUT_FORMAT_CONF, args.input_format)
    if args.analysis == "ingest_order_files":
        # --data is the landing folder of daily files, --out the target table.
        ingest_order_files(spark, args.data, args.out, args.checkpoint)
        return
    df = run(spark, args.analysis, args.data, args.out)
    if not args.out:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
