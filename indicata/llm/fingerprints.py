"""Vectorised fingerprints of byte strings, words and word sequences.

The functions work on one Arrow batch of texts at a time: the texts lie end to
end in one byte array, and every substring's fingerprint follows from two
entries of one running sum, so the cost per byte does not depend on lengths.
A fingerprint has 64 bits and is the same in every task, so equal content can be
matched by a shuffle on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 250_000

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xA0761D6478BD642F)
    out ^= out >> np.uint64(32)
    return out


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text; a longer text
    gets a batch of its own. Arrow gives back the memory of batches that are done, which
    it would keep for as long as the worker process lives."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        ends = text_bytes(batch.column(column))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
        del batch
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one
    entry more than texts). A null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


class RollingSum:
    """Fingerprints of any substring of ``data``."""

    def __init__(self, data: np.ndarray):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def every(self, length: int) -> np.ndarray:
        """The fingerprint of the ``length`` bytes from each position on."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of a batch: runs of bytes other than ASCII white space.

    ``starts`` and ``ends`` are byte positions, ``first`` holds the index of
    each text's first word (one entry more than texts), ``names`` the words'
    fingerprints.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        inner = ~_SPACE[data]
        begins, stops = inner.copy(), inner.copy()
        begins[1:] &= ~inner[:-1]
        stops[:-1] &= ~inner[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inner[edges]
        stops[edges - 1] = inner[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.names = RollingSum(_LOWER[data] if lower else data).between(self.starts, self.ends)

    def runs(self, size: int) -> np.ndarray:
        """The fingerprint of the ``size`` words from each word on, text
        borders ignored; empty if the batch has fewer words."""
        return sequence_names(self.names, size)


def sequence_names(names: np.ndarray, size: int) -> np.ndarray:
    n = len(names) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weights = powers(BASE, size + 1)[1:]
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += names[k : k + n] * weights[k]
    return mix(total)
