"""Remove long passages that occur earlier in the corpus, byte by byte.

Every ``length``-byte string that also starts earlier (in a document with a
smaller id, or earlier in the same document) is removed; overlaps add up, and
strings are judged on the input.

As in suffix sorting by prefix doubling, strings are compared by names that
reach further in each round, and a position leaves as soon as its name is
unique. Names are fingerprints, so all tasks agree on them without a sort, and
windows that surely share their fate go through a round as one range:

1. A window's anchor is the position in it with the smallest short name, which
   equal windows choose alike. The windows of an anchor are one range; if its
   short name occurs once in the corpus, all of them are unique.
2. Ranges left open split into blocks of a few windows, named by the bytes that
   all windows of the block share.
3. Blocks left open split into single windows with names of full length.

In each round a range whose windows taken together occur earlier is repeated as
a whole. What stays open are ranges that share the name but differ around it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.llm.fingerprints import BASE, RollingSum, mix, slices, text_bytes
from indicata.operators.lookup import bounded_broadcast
from indicata.session import checkpoint_root

LENGTH = 100
BLOCK = 8

RANGES = "id long, name long, joint long, span long"

# A range of windows in one long: start of the first window, distance from there
# to the anchor, number of further windows, and whether the same text holds the
# same range earlier.
_LOW, _ANCHOR, _SIZE, _FIELD = 21, 11, 1, 1023


def double_names(names: np.ndarray, offset: int) -> np.ndarray:
    """From names of strings of some length, those of the strings that reach
    ``offset`` bytes further, ``offset`` being at most that length."""
    if len(names) <= offset:
        return np.zeros(0, np.uint64)
    return mix(names[:-offset] * np.uint64(BASE) + names[offset:])


def names_of_length(short: np.ndarray, reach: int, length: int) -> np.ndarray:
    """The name of the ``length`` bytes from each position on, from those of
    the first ``reach`` of them."""
    while reach < length:
        step = min(reach, length - reach)
        short = double_names(short, step)
        reach += step
    return short


def anchored_ranges(rolling: RollingSum, offsets: np.ndarray, length: int):
    """Text index, first and last window, and anchor of each range, as byte
    positions in the batch, with the anchors' short names."""
    short = length // 4
    names = rolling.every(short)
    width = length - short + 1
    nothing = [np.zeros(0, np.int64)] * 5
    if len(names) < width:
        return nothing
    place = (1 << 24) - 1
    spots = np.arange(len(names), dtype=np.uint64)
    smallest = (names & ~np.uint64(place)) | (spots & np.uint64(place))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    starts = np.arange(len(smallest))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(starts)]
    whole = starts + length <= offsets[text + 1]
    starts, text = starts[whole], text[whole]
    if not len(starts):
        return nothing
    anchor = starts + (((smallest[whole] & np.uint64(place)).astype(np.int64) - starts) & place)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return [text[first], starts[first], starts[last], anchor[first], names[anchor[first]]]


def split_ranges(text, low, high, anchor, size: int):
    """The ranges cut where the distance to the anchor is a multiple of
    ``size``, so that equal windows fall into blocks alike."""
    top = (anchor - low) // size
    count = top - (anchor - high) // size + 1
    block = np.repeat(top, count) - _steps(count)
    text, low, high, anchor = (np.repeat(x, count) for x in (text, low, high, anchor))
    return text, np.maximum(low, anchor - block * size - size + 1), np.minimum(high, anchor - block * size), anchor, block


def _steps(count: np.ndarray) -> np.ndarray:
    """0 ... n - 1 for each n of ``count``, end to end."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)


def _range_rows(batch, offsets, rolling, text, low, high, anchor, names, length) -> pa.RecordBatch:
    joint = mix(rolling.between(low, high + length) + (anchor - low).astype(np.uint64) * np.uint64(BASE))
    keys = mix((names ^ joint) + text.astype(np.uint64) * np.uint64(BASE))
    again = np.ones(len(keys), np.int64)
    again[np.unique(keys, return_index=True)[1]] = 0
    span = (low - offsets[text] << _LOW) | (anchor - low << _ANCHOR) | (high - low << _SIZE) | again
    columns = [batch.column("id").take(pa.array(text)), *(pa.array(x.view(np.int64)) for x in (names, joint, span))]
    return pa.RecordBatch.from_arrays(columns, ["id", "name", "joint", "span"])


def _first_round(documents: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            rolling = RollingSum(data)
            text, low, high, anchor, names = anchored_ranges(rolling, offsets, length)
            yield _range_rows(batch, offsets, rolling, text, low, high, anchor, names.view(np.uint64), length)

    return documents.mapInArrow(run, RANGES)


def _next_round(documents: DataFrame, left_open: DataFrame, size: int, length: int) -> DataFrame:
    """The open ranges in blocks of ``size`` windows, named by the bytes that
    the windows of a full block share."""
    listed = left_open.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans")).withColumnRenamed("id", "span_id")
    rows = documents.join(
        bounded_broadcast(listed, materialize=True), F.col("id").eqNullSafe(F.col("span_id"))
    ).select("id", "text", "spans")
    core = length - size + 1

    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            rolling = RollingSum(data)
            named = names_of_length(rolling.every(length // 4), length // 4, core)
            spans = batch.column("spans")
            packed = spans.flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
            low = offsets[text] + (packed >> _LOW)
            anchor, high = low + ((packed >> _ANCHOR) & _FIELD), low + ((packed >> _SIZE) & _FIELD)
            inside = high + length <= offsets[text + 1]
            text, low, high, anchor, block = split_ranges(text[inside], low[inside], high[inside], anchor[inside], size)
            yield _range_rows(batch, offsets, rolling, text, low, high, anchor, named[anchor - block * size], length)

    return rows.mapInArrow(run, RANGES)


def _settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repeated, open): ranges that occur earlier as a whole, and the first of
    each kind where kinds share a name."""
    shared = ranges.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    met = ranges.join(bounded_broadcast(shared, materialize=True), "name", "left_semi").checkpoint()
    again = F.col("span").bitwiseAND(1) == 1
    place = F.coalesce("id", F.lit(-(1 << 63)))
    kinds = met.where(~again).groupBy("name", "joint").agg(F.min(place).alias("first_id"))
    mixed = kinds.groupBy("name").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    marked = met.join(kinds.join(mixed, "name"), ["name", "joint"])
    is_first = ~again & (place == F.col("first_id"))
    marked = marked.select("id", "span", is_first.alias("is_first"), "mixed").where("not is_first or mixed").drop("mixed").checkpoint()
    return marked.where("not is_first").select("id", "span"), marked.where("is_first").select("id", "span")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, span) from rows (id, text): ranges of ``length``-byte windows that
    also start earlier in the corpus, packed as ``merge_spans`` reads them.

    Null ids come before all others. Where rows share an id, neither's windows
    count as earlier than the other's.
    """
    if not 8 <= length <= _FIELD:
        raise ValueError(f"length must lie between 8 and {_FIELD}")
    checkpoint_root(documents.sparkSession)
    repeated, left_open = _settle(_first_round(documents, length))
    for size in (BLOCK, 1):
        more, left_open = _settle(_next_round(documents, left_open, min(size, length // 4), length))
        repeated = repeated.unionByName(more)
    return repeated


def merge_spans(spans: list[int], length: int) -> list[int]:
    """Where each maximal removed byte run starts and ends, one after the other, from
    packed ranges of windows."""
    edges: list[int] = []
    for packed in sorted(spans):
        low = packed >> _LOW
        end = low + ((packed >> _SIZE) & _FIELD) + length
        if edges and low <= edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += low, end
    return edges


def removed_runs(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(span_id, edges) from rows (id, text): the runs to remove from each document that
    has any, as ``merge_spans`` gives them. They take far less room than the ranges."""
    spans = repeated_spans(documents, length).groupBy("id").agg(F.collect_list("span").alias("spans"))

    def run(batches):
        for batch in batches:
            edges = [merge_spans(found, length) for found in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(edges, pa.list_(pa.int64()))], ["span_id", "edges"])

    return spans.mapInArrow(run, "span_id long, edges array<long>")


def remove_repeats(
    documents: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """For every document: the columns ``keep`` as struct ``row``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the
    remaining bytes) and ``kept``, these bytes as text without the characters of
    which a cut has left only a part.

    A null text has no bytes, texts under ``length`` bytes stay whole, and rows
    that agree in id and text are judged alike. An empty table gives no rows.
    """
    plain = documents.select(documents[f"`{id_col}`"].cast("long").alias("id"), documents[f"`{text_col}`"].alias("text"))
    rows = documents.select(
        F.struct(*[documents[f"`{c}`"] for c in keep]).alias("row"),
        documents[f"`{id_col}`"].cast("long").alias("id"),
        documents[f"`{text_col}`"].alias("text"),
    ).join(bounded_broadcast(removed_runs(plain, length), materialize=True), F.col("id").eqNullSafe(F.col("span_id")), "left")

    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            found = batch.column("edges")
            out = []
            for k in range(batch.num_rows):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                cuts = [min(edge, len(text)) for edge in found[k].as_py() or []]
                ends = [0, *cuts, len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append((len(text), len(text) - len(kept), len(cuts) // 2, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            )

    made = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    return rows.select("row", "text", "edges").mapInArrow(run, T.StructType([rows.schema["row"], *made.fields]))


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut from their text. Those of which
    nothing is left go; a text that was empty before stays."""
    made = remove_repeats(documents, documents.columns, id_col, text_col, length)
    columns = [
        (F.when(F.col(f"row.`{c}`").isNotNull(), F.col("kept")) if c == text_col else F.col(f"row.`{c}`")).alias(c)
        for c in documents.columns
    ]
    return made.where("n_bytes = 0 or n_removed < n_bytes").select(*columns)
