"""The audit of filters against a run of every order on made-up documents."""

import itertools
import random
import re

from indicata.llm.filter_audit import audit

DOCUMENTS = "doc_id long, text string, source string, part string, bits int"
LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(200)]
    texts = [None, "", " \n", "#", "one\x1ctwo", "É" * 60]
    for _ in range(80):
        text = " ".join(rng.choices(words[: rng.choice([20, 200])], k=rng.choice([20, 49, 50, 90])))
        texts.append(text.upper() if rng.random() < 0.2 else text + rng.choice(["", " #", "|", " "]))
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return [(7 * k - 90, text, rng.choice(["a", "b", "", None]), "clash", None) for k, text in enumerate(texts)]


def failed(rows):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        checks = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text) is not None,
            first[text] < doc_id,
        )
        out[doc_id] = {letter for letter, fails in zip("ABCDE", checks) if fails}
    return out


def brute_force(rows, labels):
    fails, label = failed(rows), {doc_id: rest for doc_id, *rest in labels}
    expected = []
    for part in {row[2] or "" for row in rows}:
        ids = [row[0] for row in rows if (row[2] or "") == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                left -= gone
                total[letter] += len(gone)
                failing = [i for i in ids if letter in fails[i]]
                good = sum(label.get(i, (None, None))[0] == 1 for i in gone)
                toxic = sum(label.get(i, (None, None))[1] == 1 for i in gone)
                alone = sum(fails[i] == {letter} for i in ids)
                steps.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), alone, good, toxic))
        expected += [(*s, total[s[1][s[2] - 1]]) for s in steps]
    return sorted(expected)


def test_equals_every_order_run_in_turn(spark):
    rows, rng = made_up_rows(), random.Random(1)
    labels = [(row[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for row in rows[::2]] + [(10**6, 1, 1), (None, 1, 1)]
    odd = rows + rows[:3] + [(None, "no id", "a", None, None)]
    got = audit(spark.createDataFrame(odd, DOCUMENTS).repartition(3), spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, labels)


def test_empty_tables(spark):
    assert audit(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).collect() == []
    one = audit(spark.createDataFrame([(1, "word", "s", None, None)], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert one.count() == 600
