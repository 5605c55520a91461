"""Store token ids compactly and read them back.

Ids are cut into groups that are coded on their own: each starts with an empty
model. The model predicts the next id from those that came after the last two ids,
after the last one, and from all ids so far: each context leaves a share to the next
shorter one, for ids that it has not seen. The probabilities drive a range coder (the
variant with one state a block, rANS). A group's ids lie in blocks of BLOCK_TOKENS, each
with a checksum; all blocks of a group are coded in step, one id of every block at a
time, and learn from each other.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.llm.fingerprints import slices, text_bytes
from indicata.llm.tokens import TokenEncoder

BLOCK_TOKENS = 1024
TOGETHER = 4096
GROUP_BYTES = 5_000_000
ID_BITS = 18
_IDS = 1 << ID_BITS
_PAIR_BITS = 18  # contexts of two ids share 2**18 places
_SPREAD = np.int64(0x1E3779B97F4A7C15)
# The model is made anew before these columns, from all columns before them.
_RENEWALS = (0, 4, 32, 160, BLOCK_TOKENS)
_PARTS = 40  # every prediction divides 2**40 parts among the ids
_ALL = float(1 << _PARTS)
# A block's state stays between _LEAST and 2**16 times that.
_LEAST, _WORD, _ONE = np.uint64(1 << 47), np.uint64(16), np.uint64(1)
_REFILLS = (_LEAST >> np.uint64(32), _LEAST >> _WORD, _LEAST)
_BITS, _MASK, _ROOM = np.uint64(_PARTS), np.uint64((1 << _PARTS) - 1), np.uint64(63 - _PARTS)
_AT_ONCE = 8  # columns whose shares are looked up together


class Model:
    """How often which id came in which context, in the columns ``seen`` (the first two
    only lead in). Contexts are the two ids before, the last id, and none.

    Occurrences lie in order of context and id; equal ones are a run. A context gives all
    its occurrences the same width and leaves a rest to the next shorter context: the
    more, the more different ids it has seen. Without context, every id has occurred once
    more. Widths are whole numbers below 2**53, so floats hold them exactly.
    """

    def __init__(self, seen: np.ndarray):
        ids = seen[2:].ravel()
        keys = np.concatenate([c << ID_BITS | ids for c in self.contexts(seen[:-2].ravel(), seen[1:-1].ravel())])
        keys.sort()
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.concatenate([np.bincount(ids, minlength=_IDS) + 1, np.diff(new, append=len(keys))])
        self.keys = np.concatenate([np.arange(_IDS), keys[new]])
        starts = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=starts[1:])
        self.runs = np.empty((len(counts), 4), np.int32)  # context, id, first occurrence, occurrences
        for k, column in enumerate((self.keys >> ID_BITS, self.keys & _IDS - 1, starts[:-1], counts)):
            self.runs[:, k] = column
        ends = np.zeros(2 + _IDS + (1 << _PAIR_BITS), np.int64)
        np.cumsum(np.bincount(self.runs[:, 0], minlength=len(ends) - 1), out=ends[1:])
        first = starts[ends]
        often = np.diff(first)
        self.places = np.zeros((len(often), 4), np.float32)  # first occurrence, occurrences, share of each
        self.places[:, 0] = first[:-1]
        self.places[:, 1] = often
        self.places[:, 2] = 1 / (often + np.maximum(np.maximum(np.diff(ends), often >> 8), 1))
        self.n_plain = int(often[0])

    @staticmethod
    def contexts(before: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        pair = (before << ID_BITS | last) * _SPREAD >> 63 - _PAIR_BITS & (1 << _PAIR_BITS) - 1
        return [pair + (1 + _IDS), last + 1]

    def index_runs(self) -> None:
        """Prepare for ``parts``."""
        self.shift = 62 - len(self.keys).bit_length()
        self.found = np.zeros(1 << 63 - self.shift, np.int32)
        self.found[self._hash(self.keys)] = np.arange(len(self.keys))

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD & 0x7FFFFFFFFFFFFFFF) >> self.shift

    def list_occurrences(self) -> None:
        """Prepare for ``ids_at``."""
        self.occurrences = np.repeat(np.arange(len(self.runs), dtype=np.int32), self.runs[:, 3])

    def parts(self, contexts: list[np.ndarray], ids: np.ndarray, base=0.0) -> tuple[np.ndarray, np.ndarray]:
        """The first part and the number of parts of each id, by the first context that
        it is found in. Parts below ``base`` are taken."""
        if not contexts:
            width, run = np.floor((_ALL - base) / self.n_plain), self.runs.take(ids, axis=0, mode="clip")
            return base + run[:, 2] * width, run[:, 3] * width
        context, *shorter = contexts
        run = self.runs.take(self.found.take(self._hash(context << ID_BITS | ids), mode="clip"), axis=0, mode="clip")
        first, often, width = self._place(context, base)
        low, size = base + (run[:, 2] - first) * width, run[:, 3] * width
        others = np.flatnonzero((run[:, 0] != context) | (run[:, 1] != ids))
        rest = (base + often * width).take(others)
        low[others], size[others] = self.parts([c.take(others) for c in shorter], ids.take(others), rest)
        return low, size

    def ids_at(self, contexts: list[np.ndarray], part: np.ndarray, base=0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that hold the given parts, and what ``parts`` returns for them."""
        if contexts:
            first, often, width = self._place(contexts[0], base)
        else:
            first, often, width = 0, self.n_plain, np.floor((_ALL - base) / self.n_plain)
        number = ((part - base) / width).astype(np.int64) + first
        run = self.runs.take(self.occurrences.take(number.astype(np.int64), mode="clip"), axis=0, mode="clip")
        ids, low, size = run[:, 1].copy(), base + (run[:, 2] - first) * width, run[:, 3] * width
        if contexts:
            rest = base + often * width
            others = np.flatnonzero(part >= rest)
            shorter = [c.take(others) for c in contexts[1:]]
            ids[others], low[others], size[others] = self.ids_at(shorter, part.take(others), rest.take(others))
        return ids, low, size

    def _place(self, context: np.ndarray, base) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = self.places.take(context, axis=0, mode="clip")
        return place[:, 0].astype(np.float64), place[:, 1], np.floor((_ALL - base) * place[:, 2].astype(np.float64))


def _write(low: np.ndarray, size: np.ndarray) -> bytes:
    """Code rows of parts, a number for each block, from the last row to the first. All
    blocks push their words on one stack, from which ``_Reader`` takes them again."""
    state, words = np.full(low.shape[1], _LEAST), []
    for begin, wide in zip(low[::-1].astype(np.uint64), size[::-1].astype(np.uint64)):
        full = np.flatnonzero(state >> _ROOM >= wide)
        while len(full):
            now = state.take(full)
            words.append(now.astype("<u2"))
            state[full] = now = now >> _WORD
            full = full[now >> _ROOM >= wide.take(full)]
        times = state // wide
        state += times * (_MASK + _ONE - wide) + begin
    return b"".join([state.astype("<u8").tobytes(), *(x.tobytes() for x in reversed(words))])


class _Reader:
    def __init__(self, data: bytes, n: int):
        self.state = np.frombuffer(data, "<u8", n).copy()
        self.words, self.at = np.frombuffer(data, "<u2", offset=8 * n), 0

    def part(self) -> np.ndarray:
        return (self.state & _MASK).astype(np.float64)

    def take(self, below: np.ndarray, size: np.ndarray) -> None:
        """Go on after an id of ``size`` parts, ``below`` of which lie before the one read."""
        self.state = state = (self.state >> _BITS) * size.astype(np.uint64) + below.astype(np.uint64)
        for least in _REFILLS:  # a state that lacks several words took them in this order
            short = np.flatnonzero(state < least)
            if len(short):
                state[short] = state.take(short) << _WORD | self.words[self.at : self.at + len(short)]
                self.at += len(short)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The coded ids, TOGETHER blocks of BLOCK_TOKENS in each piece."""
    return [_encode(ids[k : k + TOGETHER * BLOCK_TOKENS]) for k in range(0, len(ids), TOGETHER * BLOCK_TOKENS)]


def _encode(ids: np.ndarray) -> bytes:
    n = -(-len(ids) // BLOCK_TOKENS)
    lanes = np.zeros(n * BLOCK_TOKENS, np.int64)
    lanes[: len(ids)] = ids
    seen = np.zeros((BLOCK_TOKENS + 2, n), np.int64)
    seen[2:] = lanes.reshape(n, BLOCK_TOKENS).T
    low, size = np.empty((BLOCK_TOKENS, n)), np.empty((BLOCK_TOKENS, n))
    for begin, end in zip(_RENEWALS, _RENEWALS[1:]):
        model = Model(seen[: begin + 2])
        model.index_runs()
        for k in range(begin, end, _AT_ONCE):
            stop = min(k + _AT_ONCE, end)
            contexts = model.contexts(seen[k:stop].ravel(), seen[k + 1 : stop + 1].ravel())
            made = model.parts(contexts, seen[k + 2 : stop + 2].ravel())
            low[k:stop], size[k:stop] = (x.reshape(-1, n) for x in made)
    return _write(low, size)


def decode_blocks(pieces: list[bytes], n_ids: int) -> np.ndarray:
    step = TOGETHER * BLOCK_TOKENS
    return np.concatenate([_decode(piece, min(step, n_ids - k * step)) for k, piece in enumerate(pieces)])


def _decode(piece: bytes, n_ids: int) -> np.ndarray:
    n = -(-n_ids // BLOCK_TOKENS)
    reader = _Reader(piece, n)
    seen = np.zeros((BLOCK_TOKENS + 2, n), np.int64)
    for begin, end in zip(_RENEWALS, _RENEWALS[1:]):
        model = Model(seen[: begin + 2])
        model.list_occurrences()
        for k in range(begin, end):
            part = reader.part()
            seen[k + 2], low, size = model.ids_at(model.contexts(seen[k], seen[k + 1]), part)
            reader.take(part - low, size)
    return seen[2:].T.ravel()[:n_ids].astype("<u4")


_GROUP = "part long, group long, doc_ids array<long>, lengths array<long>, pieces array<binary>, checksums array<long>"


def write_tokens(
    documents: DataFrame, path: str, vocabulary: str, end_id: int = 0, keep_spaces: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts in ascending id order and write them to new files below
    ``path``. A null text has only the end id; rows with equal ids lie together."""
    rows = documents.select(documents[f"`{id_col}`"].cast("long").alias("id"), documents[f"`{text_col}`"].alias("text"))

    def group(encoder: TokenEncoder, number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        stream, lengths = encoder.encode_array(table["text"].chunk(0))
        sums = [zlib.crc32(stream[k : k + BLOCK_TOKENS]) for k in range(0, len(stream), BLOCK_TOKENS)]
        row = [TaskContext.get().partitionId(), number, table["id"].to_numpy(), lengths, encode_blocks(stream), sums]
        names = ["part", "group", "doc_ids", "lengths", "pieces", "checksums"]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

    def run(batches):
        encoder = TokenEncoder(vocabulary, end_id, keep_spaces)
        waiting, size, number = [], 0, 0
        for batch in slices(batches, "text"):
            waiting.append(batch)
            size += len(text_bytes(batch.column("text"))[0])
            if size >= GROUP_BYTES:
                yield group(encoder, number, waiting)
                waiting, size, number = [], 0, number + 1
        if waiting:
            yield group(encoder, number, waiting)

    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, _GROUP).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids) of every document: the tokens of all documents before it
    and its own ids as little-endian 32-bit numbers. A damaged block is an error."""
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "group", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = F.sum("n").over(Window.orderBy("part", "group")) - F.col("n")
    rows = stored.join(F.broadcast(sizes.select("part", "group", before.alias("before"))), ["part", "group"])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["lengths"]])
                ids = decode_blocks(row["pieces"], int(ends[-1]))
                for k, expected in enumerate(row["checksums"]):
                    if zlib.crc32(ids[k * BLOCK_TOKENS : (k + 1) * BLOCK_TOKENS]) != expected:
                        raise ValueError(f"block {k} of group {row['group']} in part {row['part']} is damaged")
                parts = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["before"]), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "ids"])

    return rows.mapInArrow(run, "id long, start long, ids binary")
