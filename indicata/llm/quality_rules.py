"""Quality rules for documents, with a verdict for each host.

Rules on single documents miss hosts whose pages are mostly machine-made, and
the plain failure rate of a host with three pages says little. The rate of each
host is therefore drawn towards the rate of the whole corpus by a beta prior,
fitted to all hosts, before it is held against the limit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.batches import with_text_columns
from indicata.llm.fingerprints import BASE, RollingSum, Words, mix
from indicata.operators.lookup import bounded_broadcast

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_HOST_FAILURE_RATE = 0.5

STATISTICS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns STATISTICS of each text of a batch."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    n_words = np.diff(words.first)

    lengths = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = _sum_by_text(lengths[words.ends] - lengths[words.starts], words.first)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])[offsets]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= (line_ends > line_starts) & (data[line_ends - 1] == 10)
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    _, repeats = _repeated(RollingSum(data).between(line_starts, line_ends), line_text)

    runs = words.runs(REPEAT_WINDOW)
    word_text = np.repeat(np.arange(n), n_words)
    whole = np.flatnonzero(word_text[: len(runs)] == word_text[REPEAT_WINDOW - 1 :][: len(runs)])
    again, _ = _repeated(runs[whole], word_text[whole])
    covered = np.zeros(len(word_text) + 1, np.int64)
    np.add.at(covered, whole[again], 1)
    np.add.at(covered, whole[again] + REPEAT_WINDOW, -1)
    in_repeat = _sum_by_text(np.cumsum(covered[:-1]) > 0, words.first)

    return [
        n_words,
        word_chars,
        np.diff(symbols),
        np.bincount(line_text, minlength=n).astype(np.int64),
        np.bincount(line_text[repeats], minlength=n).astype(np.int64),
        in_repeat,
    ]


def _sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def _repeated(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all names that a text holds twice or more, and of those
    after the first."""
    keys = mix(names + text.astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    in_group = np.zeros(len(order), bool)
    in_group[1:] |= same
    in_group[:-1] |= same
    return order[in_group], order[1:][same]


def base_failed() -> Column:
    """Too few words, or too many of them in passages that the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def any_rule_failed() -> Column:
    """The base rules, more than one symbol in ten words, over three lines in
    ten repeated, or words that are unusually short or long on average."""
    mean_chars = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (
        base_failed()
        | (10 * F.col("n_symbols") > F.col("n_words"))
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
        | ~mean_chars.between(2, 12)
    )


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, n_documents, n_failed, failure_rate, host_failed) from rows with
    ``host`` and boolean ``failed``. ``failure_rate`` is the mean of the beta
    posterior; with one host, or hosts that do not differ, it is close to the
    rate of the corpus."""
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_documents"), F.count_if("failed").alias("n_failed")
    )
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n_documents").alias("n"),
        F.sum("n_failed").alias("f"),
        F.sum(F.col("n_documents").cast("double") ** 2).alias("nn"),
        F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_documents")).alias("ffn"),
    ).first()
    alpha, beta = fit_beta_prior(total["hosts"], total["n"] or 0, total["f"] or 0, total["nn"] or 0, total["ffn"] or 0)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", rate >= max_rate)


def fit_beta_prior(hosts: int, n: int, failed: int, squares: float, failed_squares: float) -> tuple[float, float]:
    """The beta prior whose mean is the corpus rate and whose spread is that
    between hosts beyond chance (method of moments). ``squares`` sums each
    host's squared size, ``failed_squares`` its squared failures over its size."""
    mean = min(max(failed / n, 1e-6), 1 - 1e-6) if n else 0.5
    spread = (failed_squares - n * mean * mean) / (mean * (1 - mean)) - (hosts - 1)
    room = n - squares / n - (hosts - 1) if n else 0
    likeness = min(max(spread / room if room > 0 else 0, 1e-4), 0.999)
    strength = 1 / likeness - 1
    return mean * strength, (1 - mean) * strength


def judge(
    documents: DataFrame,
    keep: list[str],
    text_col: str = "text",
    host_col: str = "source",
    max_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """The columns ``keep`` as struct ``row``, the text statistics,
    ``base_failed``, ``host_failed`` and ``kept`` for every row.

    A null text has no words and fails. Rows without a host count as one host.
    Repeated rows are judged alike and each count. An empty table gives none.
    """
    carried = list(dict.fromkeys([*keep, host_col]))
    measured = with_text_columns(
        documents, documents[f"`{text_col}`"], carried, text_statistics, STATISTICS
    ).withColumn("host", F.col("row")[host_col])
    hosts = documents.select(documents[f"`{host_col}`"].alias("h"), documents[f"`{text_col}`"].alias("t"))
    judged = with_text_columns(hosts, F.col("t"), ["h"], text_statistics, STATISTICS).select(
        F.col("row.h").alias("host"), any_rule_failed().alias("failed")
    )
    verdicts = bounded_broadcast(
        host_verdicts(judged, max_rate).select(F.col("host").alias("verdict_host"), "failure_rate", "host_failed"),
        materialize=True,
    )
    return (
        measured.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))
        .drop("host", "verdict_host")
    )


def keep_good(documents: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(documents, documents.columns, text_col, host_col).where("kept").select("row.*")
