"""Cleaning steps shared by the loaders: dropping non-data lines and giving
missing join keys a value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_non_data_lines(lines: DataFrame, col: str = "line", equals: tuple[str, ...] = (),
                        prefixes: tuple[str, ...] = (), contains: tuple[str, ...] = (),
                        drop_blank: bool = True) -> DataFrame:
    """Remove blank lines (empty or only white space), lines equal to one of
    ``equals``, starting with one of ``prefixes`` or containing one of
    ``contains``, wherever they occur in a file.  Substring matching also
    removes data lines that happen to hold the marker; prefixes or equality
    are the safer choice for headers."""
    c = F.col(col)
    tests = []
    if drop_blank:
        tests.append(c.rlike(r"(?U)^\s*$"))
    if equals:
        tests.append(c.isin(list(equals)))
    tests += [c.startswith(p) for p in prefixes]
    tests += [c.contains(s) for s in contains]
    if not tests:
        return lines
    bad = reduce(lambda a, b: a | b, tests)
    return lines.where(c.isNotNull() & ~bad)


def fill_missing_keys(df: DataFrame, cols: list[str], value: str = "blank") -> DataFrame:
    """Give rows without a key the sentinel ``value`` so that they group and
    join with each other.  A real key equal to the sentinel would merge with
    them; ``sluice.operators.joins.join_matching_missing`` avoids that."""
    return df.na.fill(value, cols)
