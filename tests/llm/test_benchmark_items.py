"""Benchmark items in documents; all questions and documents are made up."""

from indicata.llm import decontamination

BEFORE, AFTER = "some plain words that come before it and", "then more plain words that follow after it"


def found(spark, documents, items):
    docs = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_benchmark_items(docs, bench).collect()
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    return {(r.doc_id, r.item_id): (r.n_words, r.verbatim) for r in rows}


def test_short_and_slot_heavy_items_are_found_word_for_word(spark):
    items = [
        "who painted the old bridge?",
        "How many km did Ann Lee drive in 3 h?",
        "Did Ann or Bob win?",
        "Ann Lee, Bob Ray, Tim Fox, Joe Day, Sue Kay, Pam Roe and Kim Poe met in Rome",
    ]
    documents = [f"{BEFORE} {item} {AFTER}" for item in items] + [items[0], "who painted the old", None, ""]
    sizes = [len(item.split()) for item in items]
    assert found(spark, documents, items) == {(k, k): (n, True) for k, n in enumerate(sizes)} | {(4, 0): (5, True)}


def test_windows_of_slots_alone_do_not_match_other_values(spark):
    names = "Ann Lee Bob Ray Tim Fox Joe Day Sue Kay Pam Roe Kim Poe"
    others = "Max Orr Eva Lin Dan Fry Leo May Ida Fay Guy Coe Amy Loe"
    assert found(spark, [f"{BEFORE} {others} {AFTER}"], [names]) == {}


def test_changed_values_count_around_a_slot_heavy_stretch(spark):
    item = "a farmer sells her apples at Ann Lee Market in Rome 12 km away and then buys bread for lunch"
    changed = "a farmer sells her apples at Bob Ray Market in Oslo 15 km away and then buys bread for lunch"
    assert found(spark, [f"{BEFORE} {changed} {AFTER}"], [item]) == {(0, 0): (20, False)}


QUESTION = "A train leaves Rome with 12 people and picks up 5 more at every stop. How many people are there after 9 stops?"


def test_copies_in_other_case_or_punctuation_are_verbatim(spark):
    copies = [QUESTION.lower(), QUESTION.upper(), QUESTION.replace(".", ";").replace("?", " ?!").replace("people", "(people)")]
    got = found(spark, [f"{BEFORE} {copy} {AFTER}" for copy in copies], [QUESTION])
    assert {key: verbatim for key, (_, verbatim) in got.items()} == {(0, 0): True, (1, 0): True, (2, 0): True}
    assert all(n >= 20 for n, _ in got.values())


def test_different_values_may_become_equal_but_not_the_reverse(spark):
    equal = QUESTION.replace("12", "7").replace("5", "7")
    assert found(spark, [f"{BEFORE} {equal} {AFTER}"], [QUESTION]) == {(0, 0): (len(QUESTION.split()), False)}
    twice = QUESTION.replace("9", "5")
    assert found(spark, [f"{BEFORE} {QUESTION} {AFTER}"], [twice]) == {}


def test_most_questions_with_new_values_are_found(spark):
    import random

    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "mer", "sto", "vik")]
    names = [w.title() for w in words]

    def filled(form):
        return " ".join({"#": str(rng.randint(2, 999)), "@": rng.choice(names)}.get(w, w) for w in form)

    forms = [[rng.choice("#@") if rng.random() < 0.15 else rng.choice(words) for _ in range(30)] for _ in range(100)]
    items = [filled(form) for form in forms]
    documents = [f"{BEFORE} {filled(form)} {AFTER}" for form in forms] + [" ".join(rng.choices(words, k=60)) for _ in range(50)]
    got = found(spark, documents, items)
    assert all(doc == item for doc, item in got)
    assert len(got) >= 85


def test_items_of_any_length_are_found_at_either_end_of_a_document(spark):
    words = "every made up item begins with these very same plain words and then goes on".split()
    items = [" ".join(words[:n]) for n in range(1, len(words) + 1)]
    documents = items + [f"{BEFORE} {item}" for item in items]
    got = found(spark, documents, items)
    for k in range(len(items)):
        longest = {item: n for (doc, item), (n, _) in got.items() if doc == k}
        assert longest == {item: item + 1 for item in range(k + 1)} | {item: k + 1 for item in range(k + 1, len(items)) if k >= 12}
        assert got[len(items) + k, k] == (k + 1, True)
