"""Tokenizers as Spark column expressions.

Three token rules occur in the analyses:

* ``words``: maximal runs of characters that are not Unicode white space
  (space, tab, no-break, thin, ideographic space, ...).  Case, punctuation
  and Unicode form are kept, so ``There``, ``there`` and ``there,`` differ.
* ``space_tokens``: the pieces between single spaces with trailing empty
  pieces removed, the rule of a JVM ``split(" ")``.  ``"a  b"`` gives three
  tokens, an empty line one empty token, a line of only spaces none.
* ``run_count``: the number of maximal runs of characters other than a plain
  space, used for space-separated zip-code lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U), \S is "not White_Space" in the Unicode sense.
WORD_PATTERN = r"(?U)\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: Column | str) -> Column:
    """Array of the words of ``line`` (NULL line gives NULL)."""
    line = _col(line)
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def space_tokens(line: Column | str) -> Column:
    """Array of single-space pieces of ``line``, trailing empty pieces removed."""
    line = _col(line)
    stripped = F.regexp_replace(line, " +$", "")
    return (F.when(line.isNull(), F.lit(None))
            .when((F.length(line) > 0) & (F.length(stripped) == 0),
                  F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ")))


def keep_space_tokens(line: Column | str) -> Column:
    """Array of single-space pieces of ``line`` with trailing empty pieces
    kept, the rule of Python's ``str.split(" ")``."""
    return F.split(_col(line), " ", -1)


TOKEN_MODES = {"whitespace": words, "space": space_tokens, "space_keep": keep_space_tokens}


def tokens(line: Column | str, mode: str = "whitespace") -> Column:
    """Tokens of ``line`` under one of the three rules: ``whitespace`` (runs
    of non-white-space), ``space`` (single-space split, trailing empty pieces
    dropped) or ``space_keep`` (single-space split keeping them)."""
    if mode not in TOKEN_MODES:
        raise ValueError(f"unknown token mode {mode!r}; expected one of {sorted(TOKEN_MODES)}")
    return TOKEN_MODES[mode](line)


def run_count(text: Column) -> Column:
    """Number of maximal runs of non-space characters; NULL or empty gives 0."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit("[^ ]+"), 0)), F.lit(0)).cast("bigint")


def contains_literal(text: Column, needle: str) -> Column:
    """Case-sensitive substring test."""
    return text.contains(needle)
