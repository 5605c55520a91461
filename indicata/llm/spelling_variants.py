"""Group the spelling variants of words: each with the far more frequent word
that differs from it by one letter.

Comparing all words with each other is out of the question, and so is listing
every word that one edit away would make, with a hundred letters to choose from.
Letters are therefore hashed to eight symbols first. A reduced word has few
neighbours, which are looked up among the reduced words of the vocabulary; what
meets there is then compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.fingerprints import BASE, BASE_INVERSE, powers
from indicata.operators.lookup import bounded_broadcast
from indicata.session import checkpoint_root

MIN_CHARS = 6
MIN_COUNT = 5
MIN_RATIO = 5
SYMBOLS = 8

LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
_MOST_WORDS = 500_000
_MOST_KEYS = 1_000_000


def _count(batches, min_chars):
    counts = Counter()

    def take():
        words = [word for word in counts if len(word) >= min_chars]
        made = [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(made, ["word", "n"])

    for batch in batches:
        for text in batch.column("data").to_pylist():
            # On UTF-8 bytes, lower() changes A-Z only.
            counts.update(_RUN.findall((text or b"").lower().decode("utf-8", "replace")))
            if len(counts) > _MOST_WORDS:
                yield take()
    yield take()


def count_words(
    documents: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT
) -> DataFrame:
    """(word, n): every run of letters in all texts, A-Z in lower case, that has
    ``min_chars`` characters and occurs ``min_count`` times. Null texts have none."""
    texts = documents.select(documents[f"`{text_col}`"].cast("binary").alias("data"))
    counted = texts.mapInArrow(lambda batches: _count(batches, min_chars), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _reduced(words: list[str]) -> np.ndarray:
    """A row of symbols (1 to SYMBOLS) for each of several words of one length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes.reshape(len(words), -1).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def word_keys(reduced: np.ndarray) -> np.ndarray:
    """One 64-bit key for each reduced word."""
    return (reduced * powers(BASE, reduced.shape[1])).sum(axis=1, dtype=np.uint64)


def neighbour_keys(reduced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for each reduced word itself and every reduced word that one
    inserted, deleted or replaced symbol makes of it, each once."""
    n, length = reduced.shape
    weights = powers(BASE, length + 1)
    terms = reduced * weights[:length]
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    after = whole - before
    rows, keys = [np.arange(n)], [whole[:, 0]]

    def add(made: np.ndarray, wanted: np.ndarray):
        row, at = np.nonzero(wanted)
        rows.append(row)
        keys.append(made[row, at])

    # Deleting any symbol of a run of equal ones gives the same word, and so
    # does inserting one more of them anywhere in the run.
    run_ends = np.ones((n, length), bool)
    run_ends[:, :-1] = reduced[:, :-1] != reduced[:, 1:]
    add(before[:, :-1] + after[:, 1:] * np.uint64(BASE_INVERSE), run_ends)
    for symbol in range(1, SYMBOLS + 1):
        symbol = np.uint64(symbol)
        other = reduced != symbol
        add(whole + (symbol - reduced) * weights[:length], other)
        add(before + symbol * weights + after * np.uint64(BASE), np.pad(other, ((0, 0), (0, 1)), constant_values=True))
    return np.concatenate(rows), np.concatenate(keys)


def _by_length(batches):
    """(words, ids) of equal length, few enough for their neighbours to fit in
    memory; the ids are an Arrow array."""
    for batch in batches:
        words, ids = batch.column("word").to_pylist(), batch.column("id").to_numpy()
        lengths = np.array([len(word) for word in words], np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            step = max(1, _MOST_KEYS // (2 * SYMBOLS * int(length) + 1))
            for k in range(0, len(at), step):
                part = at[k : k + step]
                yield [words[i] for i in part], ids[part]


def _with_keys(batches):
    for words, ids in _by_length(batches):
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(word_keys(_reduced(words)).view(np.int64))], ["id", "key"])


def _with_neighbour_keys(batches):
    for words, ids in _by_length(batches):
        rows, keys = neighbour_keys(_reduced(words))
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(keys.view(np.int64))], ["id", "key"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(id, word, n, near, near_n) for every two words of (id, word, n) that
    differ by one inserted, deleted or replaced character, in both directions."""
    plain = vocabulary.select("id", "word")
    keys = plain.mapInArrow(_with_keys, "id long, key long").withColumnRenamed("id", "near_id")
    looked_up = plain.mapInArrow(_with_neighbour_keys, "id long, key long")
    met = looked_up.join(bounded_broadcast(keys, materialize=True), "key").where("id <> near_id").drop("key")
    others = vocabulary.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = met.join(bounded_broadcast(others), "near_id").join(bounded_broadcast(vocabulary), "id")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("id", "word", "n", "near", "near_n")


def group_variants(counts: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """For every word of (word, n): ``form``, the most frequent word near to it
    if that is ``min_ratio`` times as frequent, with ``form_n``; ``n_near``, how
    many words are near; and ``root``, the last form of forms, or the word itself.

    Of equally frequent words the first in code-point order is the form. Words
    must be distinct and not null; an empty table gives no rows.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2, so that forms end")
    checkpoint_root(counts.sparkSession)
    # Checkpointed at once: the numbers must not change when a task runs again.
    vocabulary = counts.select(F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = vocabulary.join(near, "id", "left")
    frequent = -F.col("best.order") >= min_ratio * F.col("n")
    formed = found.select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = _last_forms(formed.where("form is not null").select("word", "form"), most, min_ratio)
    return formed.join(bounded_broadcast(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _last_forms(forms: DataFrame, most: int, min_ratio: int) -> DataFrame:
    """(word, root) from (word, form). Counts grow ``min_ratio``-fold from form to
    form, which bounds the way to the root; each round doubles the steps taken."""
    reached = forms.withColumnRenamed("form", "root")
    steps = max(1, math.ceil(math.log(most, min_ratio)))
    for _ in range(math.ceil(math.log2(steps))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = (
            reached.join(bounded_broadcast(further), "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"))
            .checkpoint()
        )
    return reached
