"""Helpers to compare a Spark result with an expected table as multisets."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    """Sorts by everything but the fractions first, which may differ slightly."""
    exact = tuple("" if isinstance(x, float) else f"{type(x).__name__}{x}" for x in row)
    return exact, tuple(x for x in row if isinstance(x, float))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def normalized_rows(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    result = con.sql(sql)
    return normalized_rows(result.fetchall())


def assert_same_rows(actual, expected, label=""):
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(map(_same, a, e)), f"{label}: first differing row\n  got      {a}\n  expected {e}"


# DuckDB result types and the Spark type names they correspond to.
DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def spark_types_of(description):
    return [DUCK_TYPES.get(str(d[1]), str(d[1])) for d in description]
