"""Projections and cleaning filters.

All of these are narrow transformations: no shuffle, and Catalyst pushes the
filters and projections into the parquet scan where the columns allow it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    """Column by exact name; names may hold spaces, brackets, dots or '&'."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select([q(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; names the table lacks are ignored."""
    return df.drop(*list(columns))


def drop_columns_matching(df: DataFrame, tokens: Iterable[str]) -> DataFrame:
    """Drop every column whose name contains any of the tokens."""
    tokens = list(tokens)
    return df.drop(*[c for c in df.columns if any(t in c for t in tokens)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by exact name at once, so two names can be swapped; unknown
    names are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def rename_ignore_case(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename the column whose name equals ``old`` ignoring case."""
    return df.toDF(*[new if c.lower() == old.lower() else c for c in df.columns])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns from expressions, all in one projection."""
    return df.withColumns(dict(exprs))


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (default: all)."""
    return df.dropna("any", subset=list(subset) if subset is not None else None)


def filter_nonzero(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Drop rows whose measure equals 0; negatives stay. Nulls stay unless
    ``keep_null`` is false."""
    c = q(column)
    return df.filter(~c.eqNullSafe(0) if keep_null else c != 0)


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows equal to ``value``; nulls stay."""
    return df.filter(~q(column).eqNullSafe(value))


def exclude_pattern(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Drop rows where an unanchored regex matches; null rows are dropped."""
    return df.filter(~q(column).rlike(regex))


def exclude_substrings(df: DataFrame, column: str, tokens: Iterable[str]) -> DataFrame:
    """Keep rows whose text contains none of the literal tokens; null rows
    are dropped."""
    c = q(column)
    cond = c.isNotNull()
    for token in tokens:
        cond = cond & ~c.contains(token)
    return df.filter(cond)


def sentinel_mask(df: DataFrame, sentinel: str = "..") -> Column:
    """True where any text column holds exactly ``sentinel``."""
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cond = F.lit(False)
    for name in text_columns:
        cond = cond | F.coalesce(q(name) == F.lit(sentinel), F.lit(False))
    return cond


def drop_sentinel_rows(df: DataFrame, sentinel: str = "..") -> DataFrame:
    """Drop rows where any text cell is exactly ``sentinel`` (only text columns
    are compared, so numeric columns never raise a cast error)."""
    return df.filter(~sentinel_mask(df, sentinel))
