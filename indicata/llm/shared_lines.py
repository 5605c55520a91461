"""Drop lines that several documents share: menus, footers, notices, copies.

Lines are compared by key: without white space at both ends, and with A-Z in
lower case. A line that enough documents hold stays in the first of them only.
Everything runs on column expressions; what is shuffled by line is a pair of
64-bit hashes, never its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.lookup import bounded_broadcast

MIN_DOCUMENTS = 2
MIN_CHARS = 10

_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``: the
    slices between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def shared_line_positions(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """(id, version, dropped) from rows (id, version, text): the ascending
    positions of lines that at least ``min_documents`` ids hold and that a
    smaller id holds already. Documents without such lines give no row."""
    keys = documents.where("id is not null").select(
        "id", "version", F.posexplode(F.transform(_lines(F.col("text")), line_key)).alias("position", "key")
    )
    lines = keys.where(F.length("key") >= min_chars).select(
        "id", "version", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")
    )
    shared = (
        lines.groupBy("hash", "check")
        .agg(F.count_distinct("id").alias("documents"), F.min("id").alias("first_id"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    # Above the broadcast bound, a line that very many documents hold is a
    # skewed join key, which adaptive execution splits.
    return (
        lines.join(bounded_broadcast(shared, materialize=True), ["hash", "check"])
        .where(F.col("id") > F.col("first_id"))
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )


def drop_shared_lines(
    documents: DataFrame,
    keep: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """For every document: the columns ``keep`` as struct ``row``, ``n_lines``
    (before dropping), ``n_dropped`` and ``kept``, the other lines joined.

    A null or empty text is one empty line. Lines whose key has under
    ``min_chars`` characters always stay. Rows with the same id are one document,
    so that none of them loses lines to another; a row without an id stays whole
    and takes no lines from others. An empty table gives no rows.
    """
    text = documents[f"`{text_col}`"]
    plain = documents.select(documents[f"`{id_col}`"].alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    found = shared_line_positions(plain, min_documents, min_chars).select(
        F.col("id").alias("found_id"), F.col("version").alias("found_version"), "dropped"
    )
    rows = documents.select(
        F.struct(*[documents[f"`{c}`"] for c in keep]).alias("row"),
        documents[f"`{id_col}`"].alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    ).join(
        bounded_broadcast(found, materialize=True),
        (F.col("id") == F.col("found_id")) & (F.col("version") == F.col("found_version")),
        "left",
    )
    cut = rows.select("row", "text", _lines(F.col("text")).alias("lines"), "dropped")
    return cut.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(_without(F.col("lines"), F.col("dropped")), "\n"))
        .alias("kept"),
    )


def without_shared_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that an earlier one holds, in their own
    columns. Documents that lose all lines go; null texts stay null."""
    made = drop_shared_lines(documents, documents.columns, id_col, text_col)
    columns = [
        (F.when(F.col(f"row.`{c}`").isNotNull(), F.col("kept")) if c == text_col else F.col(f"row.`{c}`")).alias(c)
        for c in documents.columns
    ]
    return made.where("n_dropped < n_lines").select(*columns)
