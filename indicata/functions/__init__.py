"""Column expressions used by the operators and pipelines."""

from indicata.functions.columns import (
    cast_or_null,
    cast_strict,
    days_between_utc,
    divide_by_rate,
    extract_digits,
    is_decimal_text,
    iso_date_prefix,
    override_where,
    pick_by_key,
    round_half_even,
    round_half_up,
    utc_date,
    year_prefix,
)

__all__ = [
    "cast_or_null",
    "cast_strict",
    "days_between_utc",
    "divide_by_rate",
    "extract_digits",
    "is_decimal_text",
    "iso_date_prefix",
    "override_where",
    "pick_by_key",
    "round_half_even",
    "round_half_up",
    "utc_date",
    "year_prefix",
]
