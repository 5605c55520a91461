"""Reshaping, grouping and joining.

Unpivots are narrow (one input row becomes N output rows in the same task).
Groupings aggregate map-side before the shuffle, so a hot key (one country
holding a large share of the rows) is reduced to one partial row per input
partition before it reaches a reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.clean import q
from indicata.operators.lookup import bounded_broadcast, sized_for_broadcast

# Sums of money are taken as exact decimals so that a mean does not depend on
# the order partitions are combined in (a floating-point sum does, and can
# flip a rounded cent). Six decimals cover the price data with room to spare.
EXACT_SUM_TYPE = "decimal(28,6)"


def unpivot_rest(df: DataFrame, ids: Sequence[str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long: every column that is not an id becomes a (name, value)
    row. Value columns are cast to one common type first when they differ."""
    values = [c for c in df.columns if c not in ids]
    return unpivot_listed(df, ids, values, var_name, value_name)


def unpivot_listed(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str, value_name: str
) -> DataFrame:
    """Wide to long over the listed value columns; other columns are dropped.
    Null values are kept as rows."""
    types = {f.name: f.dataType for f in df.schema.fields}
    common = {types[v] for v in values}
    cols = [q(c) for c in ids]
    if len(common) > 1:
        vals = [q(v).cast("string").alias(v) for v in values]
    else:
        vals = [q(v) for v in values]
    narrowed = df.select(*cols, *vals)
    return narrowed.unpivot([q(c) for c in ids], [q(v) for v in values], var_name, value_name)


def stack_years(df: DataFrame, label_to_column: Mapping[object, str], var_name: str = "Year", value_name: str = "Value") -> DataFrame:
    """Emit one labelled row per entry, keeping all input columns. Values of
    differing types are cast to text so the stacked column has one type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    mixed = len({types[c] for c in label_to_column.values()}) > 1
    args = [F.lit(len(label_to_column))]
    for label, column in label_to_column.items():
        args.extend([F.lit(label), q(column).cast("string") if mixed else q(column)])
    return df.select("*", F.stack(*args).alias(var_name, value_name))


def exact_mean(column: str | Column) -> Column:
    """Mean of a money column, computed from an exact decimal sum."""
    c = q(column) if isinstance(column, str) else column
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double") / F.count(c)


def group_mean(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Unweighted mean of ``column`` per key (hash aggregation with a map-side
    partial step)."""
    return df.groupBy(*[q(k) for k in keys]).agg(F.avg(q(column)).alias(alias))


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    stats: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` for each key, optionally
    with per-key aggregates attached.

    ``order_by`` must be unique over the table (a row id). The smallest id per
    key is found by a hash aggregation with a partial step, then the chosen
    rows are fetched by joining on the id alone: ids are unique, so that join
    has no hot key however skewed ``keys`` are. The per-key table is
    broadcast only after a size check.
    """
    aggs = [F.min(q(order_by)).alias(order_by)]
    aggs += [expr.alias(name) for name, expr in (stats or {}).items()]
    chosen = df.groupBy(*[q(k) for k in keys]).agg(*aggs).drop(*keys)
    return df.join(bounded_broadcast(chosen, materialize=True), order_by, "inner")


def join_group_stat(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a per-key statistic with an inner equi-join. The statistic
    table is materialised once, size-checked and broadcast when small."""
    return df.join(bounded_broadcast(stats, materialize=True), list(keys), "inner")


def join_with_suffixes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y"), how: str = "inner"
) -> DataFrame:
    """Equi-join that keeps both copies of a clashing non-key column, renamed
    with a suffix per side."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lft = left.toDF(*[c + suffixes[0] if c in clash else c for c in left.columns])
    rgt = right.toDF(*[c + suffixes[1] if c in clash else c for c in right.columns])
    return fan_out_join(lft, rgt, keys, how) if how in ("inner", "left") else lft.join(rgt, list(keys), how)


DEFAULT_SALTS = 32


def salted_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], salts: int = DEFAULT_SALTS, how: str = "inner"
) -> DataFrame:
    """Equi-join that spreads every key over ``salts`` tasks.

    Each row of ``big`` gets a salt from a hash of its whole content; each
    row of ``small`` is repeated once per salt. Joining on (keys, salt) gives
    the same rows as joining on keys, but a hot key's many-to-many expansion
    is split over ``salts`` reducers instead of one. Only ``small`` grows
    (by a factor of ``salts``). ``how`` may be 'inner' or 'left' (rows of
    ``big`` kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join keeps the rows of the big side: use 'inner' or 'left'")
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[q(c) for c in big.columns]), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, list(keys) + ["_salt"], how).drop("_salt")


def fan_out_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Many-to-many equi-join of a larger and a smaller table.

    The smaller side is checkpointed and size-checked. When it fits, it is
    broadcast and the expansion happens where the larger side's rows already
    are; otherwise a salted shuffle join splits each key over ``salts``
    tasks, so a hot key cannot pile its whole product onto one reducer.
    """
    small, fits = sized_for_broadcast(small, materialize=True)
    if fits:
        return big.join(F.broadcast(small), list(keys), how)
    return salted_join(big, small, keys, salts, how)


def join_panel(tables: Sequence[DataFrame], keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join tables in order on the same keys.

    Each next table is joined to the running result through
    :func:`fan_out_join`, with the next table as the smaller side; columns
    keep the order keys, then each table's other columns in turn.
    """
    result = tables[0]
    for table in tables[1:]:
        joined = fan_out_join(result, table, keys, how)
        others = [c for c in result.columns if c not in keys] + [c for c in table.columns if c not in keys]
        result = joined.select(*[q(c) for c in list(keys) + others])
    return result


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows; nulls compare equal."""
    return df.distinct()
