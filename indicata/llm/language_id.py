"""Tell the language of a text by how well known texts of each language explain it.

A suffix automaton per language holds every substring of some labelled text.
A text is parsed against each into phrases, every phrase being the longest match
from where the last one ended. The language that needs the fewest phrases for
the same text wins: the count estimates the cross entropy between the two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.batches import with_text_columns

SAMPLE_TEXTS = 200
SAMPLE_CHARS = 150
SEGMENT_BYTES = 512
UNKNOWN = "und"
_PAD = 1  # symbol that leaves the parse as it is; symbol 0 stands for all that is no letter


def letters(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case, and 0 for ASCII characters that are no letters."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    table[65:91] = table[97:123] = np.arange(97, 123)
    out = table[data]
    upper = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    out[upper] += 0x20
    return out


def suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """Row per state, column per symbol: twice the next state, plus one where the
    phrase ends and the symbol begins a new one."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    start = np.array([moves[0].get(symbol, 0) for symbol in range(size)])
    table = np.tile((2 * start + 1).astype(np.int32), (len(moves), 1))
    for state, row in enumerate(moves):
        for symbol, target in row.items():
            table[state, symbol] = 2 * target
    table[:, _PAD] = 2 * np.arange(len(moves))
    return table


def learn(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray | list]:
    """Automata from up to SAMPLE_TEXTS different passages of each language. Each
    text offers SAMPLE_CHARS characters from a place that its hash picks, so that
    copies and common openings do not fill the sample; rows without text or
    language offer none."""
    text, lang = examples[f"`{text_col}`"], examples[f"`{lang_col}`"]
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    places = F.greatest(F.length(text) - (SAMPLE_CHARS - 1), F.lit(1))
    passage = F.substring(text, (F.pmod(F.xxhash64(text), places) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    from_first_letter = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{SAMPLE_CHARS - 1}}}", 0)
    rows = (
        examples.select(F.when(passage.rlike(r"\p{L}"), passage).otherwise(from_first_letter).alias("text"), lang.alias("lang"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("k", F.row_number().over(order))
        .where(F.col("k") <= SAMPLE_TEXTS)
        .collect()
    )
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda row: (row["lang"], row["k"])):
        texts.setdefault(row["lang"], []).append(letters(np.frombuffer(row["text"].encode(), np.uint8)).tobytes())
    seen = sorted({byte for parts in texts.values() for part in parts for byte in part} - {0})
    symbol = np.zeros(256, np.uint8)
    symbol[seen] = np.arange(2, len(seen) + 2)
    tables = [suffix_automaton(symbol[np.frombuffer(b"\0".join(parts), np.uint8)].tolist(), len(seen) + 2) for parts in texts.values()]
    return {"languages": list(texts), "symbol": symbol, "tables": tables}


def count_phrases(data: np.ndarray, offsets: np.ndarray, model: dict) -> np.ndarray:
    """Phrases of each text (columns) in each language (rows). Texts are parsed in
    segments of SEGMENT_BYTES, all at once; a phrase ends with its segment."""
    symbols = np.append(model["symbol"][letters(data)], np.uint8(_PAD))
    parts = -(-np.diff(offsets) // SEGMENT_BYTES)
    text = np.repeat(np.arange(len(parts)), parts)
    ends = np.cumsum(parts)
    begin = offsets[text] + (np.arange(len(text)) - np.repeat(ends - parts, parts)) * SEGMENT_BYTES
    stop = np.minimum(begin + SEGMENT_BYTES, offsets[text + 1])
    at = begin[None, :] + np.arange(SEGMENT_BYTES)[:, None]
    lanes = symbols[np.where(at < stop[None, :], at, len(data))].astype(np.int32)
    counts = []
    for table in model["tables"]:
        flat, width = table.ravel(), table.shape[1]
        state, ended = np.zeros(len(text), np.int32), np.ones(len(text), np.int64)
        for row in lanes:
            step = flat[state * width + row]
            ended += step & 1
            state = step >> 1
        counts.append(np.bincount(text, ended, len(parts)))
    return np.array(counts)


def predict(documents: DataFrame, model: dict, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` as struct ``row``, ``lang_pred`` and ``score``, the
    share of phrases that the winner saves against the runner-up.

    Null texts, texts without a letter and all texts when no language is known get
    ``UNKNOWN`` and 0. On a tie the language first in the alphabet wins.
    """
    names = np.array([*model["languages"], UNKNOWN], dtype=object)

    def compute(data, offsets):
        n = len(offsets) - 1
        if len(names) == 1:
            return [pa.array([UNKNOWN] * n), np.zeros(n)]
        counts = count_phrases(data, offsets, model)
        order = np.sort(counts, axis=0)
        score = 1 - order[0] / np.maximum(order[min(1, len(order) - 1)], 1)
        return [pa.array(names[counts.argmin(axis=0)], pa.string()), np.clip(score, 0, 1)]

    text = documents[f"`{text_col}`"]
    rows = documents.select(
        F.struct(*[documents[f"`{c}`"] for c in keep]).alias("kept"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
        text.alias("text"),
    )
    made = with_text_columns(rows, F.col("text"), ["kept", "has_letter"], compute, "lang string, score double")
    known = F.col("row.has_letter")
    return made.select(
        F.col("row.kept").alias("row"),
        F.when(known, F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
    )
