"""Dimension lookups with checked broadcasts.

A lookup table is broadcast only after its rows and bytes have been checked
against bounds; the check reads at most one row more than the bound allows.
Beyond the bounds the join is left to the planner (shuffle join, with AQE
re-planning from runtime sizes), so a lookup that grows with the data never
overwhelms executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.session import checkpoint_root

# Rows a lookup may have and still be broadcast. Currency tables hold a few
# hundred rows; the bound leaves room for larger dimensions such as a daily
# rate calendar (days x codes) while staying far below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Bytes such a lookup may take, however few its rows: every executor and the
# driver hold a copy.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """About the bytes that a row takes in memory."""
    total = F.lit(24)
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = F.octet_length(column) + 8
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = F.octet_length(F.to_json(F.struct(column)))
        else:
            size = F.lit(8)
        total = total + F.coalesce(size, F.lit(8))
    return total


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    bound = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    return _within_bounds(df.limit(bound + 1), bound)


def _within_bounds(df: DataFrame, max_rows: int) -> bool:
    size = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return size["n"] <= max_rows and (size["b"] or 0) <= DEFAULT_BROADCAST_BYTES


def sized_for_broadcast(
    df: DataFrame, max_rows: int | None = None, materialize: bool = False
) -> tuple[DataFrame, bool]:
    """(df, fits): ``df`` (checkpointed when ``materialize``, so that a derived
    side is computed once) and whether its rows and bytes are within bounds."""
    if not materialize:
        return df, fits_broadcast(df, max_rows)
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    # A plain scan of what was just written, cheaper than a bounded read.
    return df, _within_bounds(df, DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, materialize: bool = False) -> DataFrame:
    """``F.broadcast(df)`` when its rows and bytes are within bounds, else ``df``.

    With ``materialize`` the candidate is first checkpointed to the shared
    checkpoint folder: a side derived from a large scan (an aggregate, a
    parsed feed) is then computed once, and both the size check and the join
    read the checkpoint instead of recomputing the plan below it.
    """
    df, fits = sized_for_broadcast(df, max_rows, materialize)
    return F.broadcast(df) if fits else df


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    on: Column | Sequence[str] | str,
    how: str = "left",
    max_rows: int | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Join a dimension to ``df``; the dimension is broadcast after a size
    check. A left lookup keeps every row of ``df`` (a dimension must be unique
    on its key for the row count to be kept)."""
    return df.join(bounded_broadcast(dim, max_rows, materialize), on, how)


def lookup_currency_code(
    df: DataFrame,
    symbols: DataFrame,
    column: str = "local_currency",
    output: str = "symbol_code",
) -> DataFrame:
    """Add ``output``: the code whose symbol equals ``column`` exactly (case,
    spaces and Unicode form count); null for unknown or null symbols."""
    dim = symbols.select(F.col("symbol").alias("_symbol"), F.col("code").alias(output))
    return lookup_join(df, dim, F.col(column) == F.col("_symbol")).drop("_symbol")


def apply_overrides(
    df: DataFrame,
    overrides: DataFrame,
    country_column: str,
    code_column: str = "symbol_code",
    output: str = "code",
) -> DataFrame:
    """Add ``output``: the override code where the country matches an
    override exactly, else ``code_column``."""
    dim = overrides.select(F.col("country").alias("_ov_country"), F.col("code").alias("_ov_code"))
    joined = lookup_join(df, dim, F.col(f"`{country_column}`") == F.col("_ov_country"))
    return joined.withColumn(output, F.coalesce(F.col("_ov_code"), F.col(code_column))).drop("_ov_country", "_ov_code")


def lookup_rate(df: DataFrame, rates: DataFrame, column: str = "code", output: str = "rate") -> DataFrame:
    """Attach each row's rate by code; unknown codes give null. ``rates``
    must be unique per code."""
    dim = rates.select(F.col("code").alias("_rate_code"), F.col("rate").alias(output))
    # Rates are parsed from the saved responses; materialise them once.
    return lookup_join(df, dim, F.col(column) == F.col("_rate_code"), materialize=True).drop("_rate_code")


def missing_codes(codes: DataFrame, rates: DataFrame, column: str = "code") -> DataFrame:
    """Distinct values of ``column`` that have no non-null rate in ``rates``."""
    have = rates.filter(F.col("rate").isNotNull()).select(F.col("code").alias(column))
    return codes.select(column).filter(F.col(column).isNotNull()).subtract(have)
