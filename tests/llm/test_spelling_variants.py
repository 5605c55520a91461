"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from indicata.llm.spelling_variants import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(counts):
    form = {}
    out = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best is not None and counts[best] >= 5 * n else None
        out[word] = [form[word], n, len(near), counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word].insert(1, root)
    return {word: tuple(rest) for word, rest in out.items()}


def made_up_counts():
    rng = random.Random(11)
    counts = {}
    for _ in range(25):
        word, n = "".join(rng.choices("aeiqyéÿ", k=rng.randint(6, 9))), 10 ** rng.randint(1, 7)
        for _ in range(12):
            counts.setdefault(word, n)
            k = rng.randrange(len(word)) if word else 0
            word = word or "qy"
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("aiqéz") + word[k + rng.randint(0, 1) :]])
            n = max(5, n // rng.choice([1, 5, 6, 30]))
    return counts | {"x" * 3000: 40, "x" * 3001: 200, "x" * 1500 + "y" + "x" * 1499: 7, "": 9, "a": 50}


@pytest.mark.parametrize("bound", [None, 0])
def test_equals_comparing_all_words(spark, monkeypatch, bound):
    if bound is not None:
        monkeypatch.setattr("indicata.operators.lookup.DEFAULT_BROADCAST_ROWS", bound)
    counts = made_up_counts()
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute_force(counts)
    assert len(got) == len(counts)


def test_words_are_runs_of_letters_of_whole_texts(spark):
    texts = ["Straße! Étoile étoile ÉTOILE's naïve_naïve x1y", None, "", "été " * 9000, "Naïve"]
    table = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = count_words(table, min_chars=3, min_count=1).collect()
    expected = {"straße": 1, "Étoile": 2, "étoile": 1, "naïve": 3, "été": 9000}
    assert {r.word: r.n for r in got} == expected


def test_empty_tables(spark):
    none = count_words(spark.createDataFrame([], "text string"))
    assert group_variants(none).collect() == []
