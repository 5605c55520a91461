"""How filters on documents interact: what each removes alone and in any order.

Every filter has a posting list for each part of the corpus: the ascending ids
of the documents that fail it. What a chain of filters removes is a union of such
lists and what the next one adds is a difference, so all orders follow from the
sizes of these few sets. The lists are merged block by block over ranges of ids,
and only sizes leave a task.
"""

from __future__ import annotations

import itertools
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.session import checkpoint_root

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
SYMBOLS = b"#$%&*|"

_UPPER = string.ascii_uppercase.encode()

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
_KINDS = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
_AUDIT_ROW = pa.schema([(name, _KINDS[kind]) for name, kind in (field.split() for field in AUDIT.split(", "))])

# Bits of an entry: one for each filter, then the labels, then "first copy".
GOOD, TOXIC, FIRST = 5, 6, 7
_SETS = 1 << len(FILTERS)


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits: too few words, too few
    distinct ones, too many capitals, a symbol of code or markup."""
    words = text.split()
    n_chars = len(text.decode("utf-8", "replace"))
    n_upper = len(text) - len(text.translate(None, _UPPER))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * n_upper > MAX_UPPER_PERCENT * n_chars) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What the ascending list ``left`` has and ``right`` has not. The shorter
    list looks up its ids in the longer one, which is skipped through, not read."""
    if len(left) <= len(right):
        at = np.searchsorted(right[:-1], left)
        return left[right[at] != left] if len(right) else left
    at = np.searchsorted(left[:-1], right)
    return np.delete(left, at[left[at] == right])


def union_sizes(lists: list[np.ndarray]) -> list[int]:
    """The size of the union of each subset of the lists; bit k of a subset's
    number stands for list k."""
    unions = [np.zeros(0, np.int64)]
    for number in range(1, 1 << len(lists)):
        newest = number.bit_length() - 1
        before = unions[number - (1 << newest)]
        added = difference(lists[newest], before)
        unions.append(np.insert(before, np.searchsorted(before, added), added))
    return [len(union) for union in unions]


def _merge_blocks(batches):
    """(part, kind, sizes) for each part of a batch of (part, id, bits) in the
    order of part and id: union sizes among all, good and toxic documents."""
    for batch in batches:
        parts, ids = batch.column("part"), batch.column("id").to_numpy()
        bits = batch.column("bits").to_numpy()
        codes = parts.dictionary_encode()
        names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        edges = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
        out = []
        for start, end in zip(edges, edges[1:]):
            block, of = ids[start:end], bits[start:end]
            postings = [block[of >> k & 1 == 1] for k in range(len(FILTERS))]
            for kind, chosen in enumerate((block, block[of >> GOOD & 1 == 1], block[of >> TOXIC & 1 == 1])):
                lists = postings if kind == 0 else [p[np.isin(p, chosen, assume_unique=True)] for p in postings]
                out.append((names[codes[start]], kind, len(chosen), union_sizes(lists)))
        columns = zip(*out) if out else ([], [], [], [])
        types = (pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types)], ["part", "kind", "total", "sizes"]
        )


def _text_bits(batches):
    for batch in batches:
        bits = [text_failures(text or b"") for text in batch.column("data").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), batch.column("digest"), pa.array(bits, pa.int32())],
            ["id", "part", "digest", "bits"],
        )


def failures(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """(part, id, bits): the filters that each document fails, and its labels."""
    text = F.coalesce(documents[f"`{text_col}`"], F.lit(""))
    rows = documents.select(
        documents[f"`{id_col}`"].cast("long").alias("id"),
        F.coalesce(documents[f"`{part_col}`"], F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"),
        text.cast("binary").alias("data"),
    ).where("id is not null")
    checkpoint_root(documents.sparkSession)
    judged = rows.mapInArrow(_text_bits, "id long, part string, digest binary, bits int").checkpoint()
    first = judged.groupBy("digest").agg(F.min("id").alias("id"))
    label = F.when(F.col("quality") == 1, 1 << GOOD).otherwise(0) + F.when(F.col("toxic") == 1, 1 << TOXIC).otherwise(0)
    marks = first.select("id", F.lit(1 << FIRST).alias("bits")).unionByName(
        labels.select(F.col("doc_id").cast("long").alias("id"), label.alias("bits"))
    )
    # Entries meet on the id, so a text with very many copies is no hot key.
    met = (
        judged.select("id", "part", "bits")
        .unionByName(marks, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"))
    )
    copied = F.when(F.col("bits").bitwiseAND(1 << FIRST) == 0, 1 << 4).otherwise(0)
    return met.where("part is not null").select("part", "id", F.col("bits").bitwiseOR(copied).alias("bits"))


def _by_order(batches):
    """One row for each part, order and step from the union sizes of the part:
    what a filter removes is what the union grows by."""
    everything = _SETS - 1
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            failed, good, toxic = row["failed"], row["good"], row["toxic"]
            removals = Counter()
            steps = []
            for order in itertools.permutations(range(len(FILTERS))):
                before = 0
                for step, k in enumerate(order, 1):
                    after = before | 1 << k
                    removed = failed[after] - failed[before]
                    removals[k] += removed
                    steps.append((order, step, k, before, after, removed))
                    before = after
            for order, step, k, before, after, removed in steps:
                out.append(
                    {
                        "part": row["part"],
                        "filter_order": "".join(FILTERS[i] for i in order),
                        "step": step,
                        "kept": row["total"] - failed[after],
                        "removed": removed,
                        "redundant": failed[1 << k] - removed,
                        "unique_fails": failed[everything] - failed[everything ^ 1 << k],
                        "good_lost": good[after] - good[before],
                        "toxic_lost": toxic[after] - toxic[before],
                        "shapley": removals[k],
                    }
                )
        yield pa.RecordBatch.from_pylist(out, _AUDIT_ROW)


def audit(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """One row for each part, order of the five filters and step: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter
    but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost``
    and ``toxic_lost`` among those removed, and ``shapley``, the filter's removals
    summed over all orders.

    A null text is empty, a null part is the empty string. Rows with the same id
    are one document: it fails A to D if one of them does, and E if each of them
    repeats the text of a smaller id. Rows without an id cannot stand in a list of
    ids and are left out. An empty table gives no rows.
    """
    listed = failures(documents, labels, id_col, text_col, part_col)
    blocks = listed.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    merged = blocks.mapInArrow(_merge_blocks, "part string, kind int, total long, sizes array<long>")
    sums = [F.sum(F.col("sizes")[k]).alias(f"s{k}") for k in range(_SETS)]
    by_kind = merged.groupBy("part", "kind").agg(F.sum("total").alias("total"), *sums)
    sizes = F.array(*[f"s{k}" for k in range(_SETS)])
    parts = by_kind.groupBy("part").agg(
        *[F.max(F.when(F.col("kind") == kind, sizes)).alias(name) for kind, name in enumerate(("failed", "good", "toxic"))],
        F.max(F.when(F.col("kind") == 0, F.col("total"))).alias("total"),
    )
    return parts.mapInArrow(_by_order, AUDIT)
