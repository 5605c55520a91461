"""Profiles, distinct values, sorting and top rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.clean import q


def distinct_values(df: DataFrame, column: str, order_by: str | None = None) -> DataFrame:
    """Distinct values of a column, null included. With ``order_by``, each
    value also gets the smallest ``order_by`` it occurs with (its first
    appearance) and the number of rows, sorted by first appearance."""
    if order_by is None:
        return df.select(q(column)).distinct()
    return (
        df.groupBy(q(column))
        .agg(F.min(q(order_by)).alias(f"first_{order_by}"), F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col(f"first_{order_by}"))
    )


def profile_columns(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: position, name, type, non-null count and the row
    count, from a single aggregation pass over the table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(q(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    out = counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.position", "e.column_name", "e.data_type", "e.non_null", "rows"
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort ascending with nulls last."""
    return df.orderBy(*[F.asc_nulls_last(q(k)) if isinstance(k, str) else k for k in keys])


def first_rows(df: DataFrame, keys: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a top-k: each partition keeps its
    own best n before one final merge). Pass keys that form a total order
    for a repeatable cut."""
    return sort_rows(df, keys).limit(n)
