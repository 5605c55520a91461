"""The similarity join and passage removal against brute force on made-up texts."""

import hashlib
import random
import re

from indicata.llm import jaccard_join, quality_rules, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def made_up_rows():
    """Random texts, copies with one to twelve changed words, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(25)]
    for base in texts[:6]:
        for edits in range(1, 13):
            copy = base.split()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "one", texts[0], texts[0].upper(), "again " * 400]
    return [(k, text, None if k % 5 else f"host{k % 3}", "clash") for k, text in enumerate(texts)]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets, root = {k: shingles(text) for k, text, *_ in rows}, {k: k for k, *_ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root, sets


def test_similar_documents_share_the_smallest_id(spark):
    rows = made_up_rows()
    expected, sets = components(rows)
    got = jaccard_join.join_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), expected[k]) for k in sets}


def test_crowded_regions_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_PAIRS", 0)
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    rows = made_up_rows()
    expected, _ = components(rows)
    got = jaccard_join.join_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: r.component_id for r in got} == expected


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    expected, _ = components(rows)
    left = jaccard_join.one_of_each_group(spark.createDataFrame([*rows, rows[0]], SCHEMA))
    assert left.columns == ["doc_id", "text", "source", "n_words"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_passages_that_occur_earlier_are_removed(spark):
    rows = made_up_rows()
    got = {r.row.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(covered), len(re.findall(b"\1+", bytes(covered))))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_a_copied_text_is_one_run_to_remove(spark):
    text = " ".join(f"word{k}" for k in range(2000))
    rows = [(1, text), (2, text), (3, f"new #{text[:500]}#between#{text[900:1500]}"), (4, None)]
    runs = {r.span_id: r.edges for r in substring_dedup.removed_runs(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert runs == {2: [0, len(text)], 3: [5, 505, 514, 1114]}


def test_quality_rules_keep_extra_columns_and_reject_short_texts(spark):
    rows = [(k, " ".join(f"word{i}" for i in range(30)), "good", "x") for k in range(40)]
    rows += [(100, None, "good", "x"), (101, "few words", None, "x"), (102, "a b c d e f g h " * 5, "good", "x")]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_a_host_of_failing_pages_is_rejected(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(k, good if k % 10 == 0 else "spam", "bad", "") for k in range(200)]
    rows += [(1000 + k, good, f"host{k % 20}", "") for k in range(400)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(1000, 1400))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.one_of_each_group(none).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0
    assert quality_rules.keep_good(none).count() == 0
