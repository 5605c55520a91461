"""Pack tokenized documents into training sequences of equal length.

Whole windows of long documents are sequences of their own. What remains of each
document is shorter than a window; these rests are combined so that few need a
cut: the shallow combinations of length classes that fill a window are
enumerated, non-negative least squares finds how often to use each so that
together they match the histogram of rests, and the counts are rounded down.
The rests left over are packed greedily, cut where a window is full, into the
gaps first. The last tokens make sequences whose lengths are powers of two,
which need no padding.

Each task packs its documents in groups of bounded size, so nothing is shuffled
and a lost task is simply run again.
"""

from __future__ import annotations

from collections import deque
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.llm.fingerprints import slices
from indicata.llm.tokens import TokenEncoder

SEQUENCE_TOKENS = 4096
CLASSES = 32
MOST_PARTS = 3
GROUP_TOKENS = 8_000_000


def combinations(classes: int = CLASSES, most: int = MOST_PARTS) -> np.ndarray:
    """How many rests of each length class (columns) each combination takes; the
    classes' upper lengths add up to a full window."""
    rows = []
    for parts in range(1, most + 1):
        for chosen in combinations_with_replacement(range(1, classes + 1), parts):
            if sum(chosen) == classes:
                rows.append(np.bincount(np.array(chosen) - 1, minlength=classes))
    return np.array(rows)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """x >= 0 that brings ``x @ columns`` closest to ``target``, by exact descent
    along one coordinate after the other."""
    x, left = np.zeros(len(columns)), target.astype(float)
    norms = (columns * columns).sum(axis=1)
    for _ in range(sweeps):
        moved = 0.0
        for k, row in enumerate(columns):
            step = max(row @ left / norms[k], -x[k])
            x[k] += step
            left -= step * row
            moved = max(moved, abs(step))
        if moved < 0.25:
            break
    return x


def plan_sequences(lengths: np.ndarray, window: int = SEQUENCE_TOKENS) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces (document, start, length) that hold every
    token once. All are full, or have a power of two as length."""
    planned = [[(int(d), k * window, window)] for d in np.flatnonzero(lengths >= window) for k in range(lengths[d] // window)]
    rests = lengths % window
    documents = np.flatnonzero(rests)
    classes = -(-rests[documents] * CLASSES // window) - 1
    waiting = [deque(documents[classes == c].tolist()) for c in range(CLASSES)]
    kinds = combinations()
    counts = non_negative_least_squares(kinds, np.bincount(classes, minlength=CLASSES)).astype(int)
    combined = []
    for kind, count in zip(kinds, counts):
        taken = [c for c in np.flatnonzero(kind) for _ in range(kind[c])]
        for _ in range(count):
            if any(len(waiting[c]) < kind[c] for c in set(taken)):
                break
            combined.append([waiting[c].popleft() for c in taken])
    left = deque(d for queue in waiting for d in queue)
    spare = int(rests[list(left)].sum())
    gaps = [window - int(rests[chosen].sum()) for chosen in combined]
    missing = sum(gaps)
    while combined and spare < missing:
        chosen = combined.pop()
        missing -= gaps.pop()
        spare += int(rests[chosen].sum())
        left.extend(chosen)

    done = 0  # tokens of the first waiting rest that are packed already

    def fill(room: int) -> list[tuple[int, int, int]]:
        nonlocal done
        pieces = []
        while room and left:
            d = left[0]
            size = min(room, int(rests[d]) - done)
            pieces.append((d, int(lengths[d] - rests[d]) + done, size))
            room, done = room - size, done + size
            if done == rests[d]:
                left.popleft()
                done = 0
        return pieces

    for chosen, gap in zip(combined, gaps):
        planned.append([(d, int(lengths[d] - rests[d]), int(rests[d])) for d in chosen] + fill(gap))
    spare -= missing
    while spare:
        size = window if spare >= window else 1 << (spare.bit_length() - 1)
        planned.append(fill(size))
        spare -= size
    return planned


def pack(
    documents: DataFrame,
    vocabulary: str,
    end_id: int = 2,
    keep_spaces: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``ids`` (little-endian 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.

    Every document ends with ``end_id``; a null or empty text has only that.
    Repeated rows are packed each. ``window`` must be a power of two.
    """
    rows = documents.select(documents[f"`{id_col}`"].alias("id"), documents[f"`{text_col}`"].alias("text"))
    made = T.StructType.fromDDL("start long, ids binary, doc_tokens long, sequence_id long, offset long")

    def rows_of(doc_ids: pa.Array, encoded: list[bytes], first: int):
        lengths = np.array([len(x) // 4 for x in encoded])
        sequences = plan_sequences(lengths, window)
        pieces = [(first + s, *piece) for s, sequence in enumerate(sequences) for piece in sequence]
        for k in range(0, len(pieces), 5_000):
            sequence, document, start, length = map(np.array, zip(*pieces[k : k + 5_000]))
            ends = np.cumsum(length)
            new = np.flatnonzero(np.diff(sequence, prepend=-1))
            base = np.repeat((ends - length)[new], np.diff(np.append(new, len(sequence))))
            offset = ends - length - base
            if k and pieces[k - 1][0] == sequence[0]:
                before = sum(p[3] for p in pieces[max(0, k - window) : k] if p[0] == sequence[0])
                offset[sequence == sequence[0]] += before
            ids = [encoded[d][4 * a : 4 * (a + n)] for d, a, n in zip(document.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(document)), pa.array(start), pa.array(ids, pa.binary()), pa.array(lengths[document]), pa.array(sequence), pa.array(offset)],
                ["id", *made.names],
            )
        return len(sequences)

    def run(batches):
        encoder = TokenEncoder(vocabulary, end_id, keep_spaces)
        ids, encoded, size, first = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            ids.append(batch.column("id"))
            new = encoder.encode(batch.column("text").to_pylist())
            encoded += new
            size += sum(map(len, new)) // 4
            if size >= GROUP_TOKENS:
                first += yield from rows_of(pa.concat_arrays(ids), encoded, first)
                ids, encoded, size = [], [], 0
        if encoded:
            yield from rows_of(pa.concat_arrays(ids), encoded, first)

    packed = rows.mapInArrow(run, T.StructType([rows.schema["id"], *made.fields]))
    return packed.select(F.col("id").alias(id_col), *made.names)
