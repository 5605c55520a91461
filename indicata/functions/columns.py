"""Scalar column expressions.

Everything here builds a native Spark ``Column``: the expressions run inside
whole-stage codegen and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as written in the indicator exports: optional sign,
# digits, optional fraction. Exponents, 'NaN', 'inf' and suffixes such as
# '1d' are not numbers here, although a lenient cast would accept them.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# YYYY-MM-DD at the start of a text date. Patterns end in \z, not $, since
# Java's $ also matches before a trailing line break.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_prefix(c: Column | str) -> Column:
    """First four characters of a date, as text ('2021-03-04' -> '2021')."""
    return F.substring(_col(c).cast("string"), 1, 4)


def extract_digits(c: Column | str) -> Column:
    """First run of digits in a text ('2020 [YR2020]' -> '2020'); null if none."""
    return F.regexp_substr(_col(c), F.lit(r"[0-9]+"))


def cast_strict(c: Column | str, data_type: str) -> Column:
    """Cast that fails the job on text that does not fit (ANSI cast)."""
    return _col(c).cast(data_type)


def is_decimal_text(c: Column | str) -> Column:
    """True where the text is a plain decimal number."""
    return _col(c).rlike(DECIMAL_TEXT)


def cast_or_null(c: Column | str, data_type: str = "double") -> Column:
    """Cast text to a number; text that is not a plain decimal gives null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(data_type))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double by scaling it and rounding ties to even.

    This matches rounding the binary double scaled by 10**digits, which is
    what numpy does; ``bround`` rounds the decimal expansion instead and
    differs on values such as 0.125 stored inexactly.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with ties away from zero."""
    return F.round(_col(c), digits)


def pick_by_key(key: Column | str, key_to_column: Mapping[object, str], default: Column | str) -> Column:
    """Take the column that ``key`` names, else ``default``.

    ``key_to_column`` maps a key value to a column name; every branch is cast
    to the type of ``default`` so mixed text and number columns do not clash.
    """
    key = _col(key)
    default = _col(default)
    expr = None
    for value, name in key_to_column.items():
        branch = F.col(name).cast("string")
        expr = F.when(key == F.lit(value), branch) if expr is None else expr.when(key == F.lit(value), branch)
    if expr is None:
        return default
    return expr.otherwise(default.cast("string"))


def override_where(c: Column | str, condition: Column, value: object) -> Column:
    """Set ``value`` wherever ``condition`` holds, else keep the column."""
    return F.when(condition, F.lit(value)).otherwise(_col(c))


def divide_by_rate(amount: Column | str, rate: Column | str) -> Column:
    """amount / rate, unrounded; null when either is null or the rate is 0."""
    return F.try_divide(_col(amount), _col(rate))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_date_prefix(c: Column | str) -> Column:
    """Date from the first ten characters when they form a valid YYYY-MM-DD.

    A leading space, DD/MM/YYYY, YYYYMMDD or an impossible day such as
    2021-02-30 gives null.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DATE_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def days_between_utc(start_date: Column | str, ts: Column | str) -> Column:
    """Whole days from ``start_date`` at 00:00 UTC to ``ts``, rounded down."""
    seconds = F.unix_seconds(_col(ts)) - F.unix_date(_col(start_date)).cast("long") * F.lit(SECONDS_PER_DAY)
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
