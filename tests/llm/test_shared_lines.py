"""Dropping of shared lines against brute force on made-up texts."""

import random

import pytest

from indicata.llm.shared_lines import drop_shared_lines, without_shared_lines

SCHEMA = "doc_id long, text string, n_lines string, dropped string"
SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(rows, min_documents=2):
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        gone = [
            doc_id is not None and len(ids := holders.get(key(line), set())) >= min_documents and min(ids) < doc_id
            for line in lines
        ]
        out.append((doc_id, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g)))
    return out


def made_up_rows():
    rng = random.Random(3)
    menu = ["Home | About | Contact", "ÉCLAIRS and more, ÀÉÎ", "exactly 10", "under ten", "", "  ", "trailing space kept \t"]
    texts = []
    for k in range(60):
        lines = [f"own line number {k} {n}" for n in range(rng.randint(0, 4))]
        for _ in range(rng.randint(0, 6)):
            line = rng.choice(menu)
            lines.insert(rng.randint(0, len(lines)), rng.choice([line, line.upper(), f" \x0b{line}\r", line.lower()]))
        texts.append("\n".join(lines))
    texts += [None, "", "\n", "\n\n\n", texts[0], "Home | About | Contact\n" * 3000, "no-break home | about | contact "]
    rows = [(k, text, "clash", None) for k, text in enumerate(texts)]
    same_id = [(3, texts[5], "clash", "x"), (3, texts[3], "clash", None), (None, texts[5], None, None)]
    return rows + same_id


@pytest.mark.parametrize("min_documents", [2, 5])
def test_equals_brute_force(spark, min_documents):
    rows = made_up_rows()
    got = drop_shared_lines(
        spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "dropped"], min_documents=min_documents
    ).collect()
    made = sorted(((r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got), key=repr)
    assert made == sorted(brute_force(rows, min_documents), key=repr)


def test_documents_keep_their_columns(spark):
    rows = [(1, "a shared long line\nmine alone", "x", None), (2, "A shared long line", None, "y"), (3, None, None, None)]
    left = without_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "n_lines", "dropped"]
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2]]


def test_empty_table_and_joins_beyond_the_broadcast_bound(spark, monkeypatch):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA), ["doc_id"]).collect() == []
    monkeypatch.setattr("indicata.operators.lookup.DEFAULT_BROADCAST_ROWS", 0)
    rows = made_up_rows()
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()
    assert sorted((r.n_lines, r.n_dropped, r.kept) for r in got) == sorted(r[1:] for r in brute_force(rows))
