"""Strict parsing of text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Invoice dates are written like 3/14/2021 9:05: month and day without
# leading zeros and a 24-hour clock.
INVOICE_DATE_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def blank_to_null(field: Column) -> Column:
    """An empty field becomes NULL."""
    return F.nullif(field, F.lit(""))


def is_integer_text(field: Column) -> Column:
    """True when the text is an optionally signed base-10 integer."""
    return F.coalesce(field.rlike(INTEGER_PATTERN), F.lit(False))


def strict_long(field: Column) -> Column:
    """BIGINT of an optionally signed base-10 integer text, else NULL
    (including overflow).  Unlike a plain cast, surrounding spaces do not
    parse."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def strict_decimal(field: Column, precision: int = 18, scale: int = 4) -> Column:
    """DECIMAL of a plain decimal text such as ``2.55``, else NULL."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast(f"decimal({precision},{scale})"))


def invoice_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ of an invoice date text, NULL when it does not parse.
    It is read with an offset of zero and counted from 1970, so no time zone
    can shift it."""
    read = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("M/d/yyyy H:mm Z"))
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(read).cast("decimal(18,6)"))
    return F.when(text.rlike(INVOICE_DATE_PATTERN), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970)


def money_text(amount: Column) -> Column:
    """Plain decimal notation without trailing fractional zeros or a bare
    point: 22.2000 -> 22.2, 5.0000 -> 5, 0.0000 -> 0."""
    text = amount.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (double quotes, JSON escapes)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
