"""Token files, packed sequences and text statistics against plain versions."""

import os
import random
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from indicata.llm import packing, quality_rules, token_files
from indicata.llm.tokens import TokenEncoder, read_vocabulary

# Made-up texts, with odd white space, copies, markers of the vocabularies and a long one.
TEXTS = [
    None,
    "",
    " ",
    "one",
    "Don't  stop\tnow\n\n  ever   again ",
    "Straße \U0001f600 naı̈ve é 12,345 <b>|x|</b> $5 & #7",
    "a <|endoftext|> b<|endoftext|>c",
    "same line here\nsame line here\n\n\nother\r\nsame line here",
    "red green blue " * 40,
    "the river runs past nine old boats and a mill " + "word " * 3 + "end",
    "the river runs past nine old boats and a mill " + "word " * 3 + "end",
    " ".join(f"w{k * k % 977}" for k in range(9000)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(7 * k, text, "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def _ids(name, end):
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    return {7 * k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end] for k, text in enumerate(TEXTS)}


def _numbers(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name, keep_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_plain_words_take_the_short_way_to_the_same_ids(name, keep_spaces):
    plain = ["The Straße, near École: ÀÇÿ!", "one word", "so... (is it) <|x|>"]
    encoder = TokenEncoder(read_vocabulary(name), 1, keep_spaces)
    whole, taken = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            taken.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    assert [_numbers(x) for x in encoder.encode(plain)] == [[*whole.encode(t, add_special_tokens=False).ids, 1] for t in plain]
    assert {x.strip() for x in taken} == {",", ":", "!", "...", ")", "(is", "<|x|>"}


def test_texts_cut_at_words_and_marks_get_the_ids_of_whole_texts():
    # Made-up texts of parts that join or part tokens, odd white space among them.
    parts = [*" \n\t'.,(<|_$×÷éÉßÿŸª²½中", "  ", "\r\n", "\u00a0", "\u3000", "\x1c", "\x85", "e\u0301", "'s", "don't", "The", "the", "12", "<|endoftext|>", "<|", "|>"]
    choose = random.Random(3)
    texts = [None, "", *("".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(5000)), ""]
    encoder = TokenEncoder(read_vocabulary("byte_bpe_50k.json"), 0, True)
    ids, lengths = encoder.encode_array(pa.array(texts))
    whole = [[*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert lengths.tolist() == list(map(len, whole))
    assert ids.tolist() == [n for one in whole for n in one]


def test_a_word_is_learned_once_whatever_marks_follow():
    encoder = TokenEncoder(read_vocabulary("byte_bpe_50k.json"), 0, True)
    encoder.encode_array(pa.array(["a boat, a boat. (boat) boat;\nboat", "boat: a boat!"]))
    assert sorted(x for x in encoder.known if "boat" in x) == [" boat", "boat"]


def test_writing_and_reading_ids_takes_few_microseconds_each():
    ids = (np.random.default_rng(1).pareto(1, 500_000) * 50).astype(np.int64) % 50_000
    begin = time.process_time()
    assert (token_files.decode_blocks(token_files.encode_blocks(ids), len(ids)) == ids).all()
    assert time.process_time() - begin < 4e-6 * len(ids)


@pytest.mark.parametrize("n_ids", [1, 1023, 1025, 5000])
def test_ids_in_several_pieces_come_back(monkeypatch, n_ids):
    monkeypatch.setattr(token_files, "TOGETHER", 2)
    ids = np.random.default_rng(n_ids).integers(0, 1 << token_files.ID_BITS, n_ids)
    assert token_files.decode_blocks(token_files.encode_blocks(ids), n_ids).tolist() == ids.tolist()


def test_token_files_give_back_every_id_in_order(spark, documents):
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_tokens(documents, path, read_vocabulary("byte_bpe_50k.json"))
    got = {r.id: r for r in token_files.read_tokens(spark, path).collect()}
    start = 0
    for doc, ids in sorted(_ids("byte_bpe_50k.json", 0).items()):
        assert (got[doc].start, _numbers(got[doc].ids)) == (start, ids)
        start += len(ids)
    assert len(got) == len(TEXTS)


def test_ids_are_predicted_from_the_two_before():
    # Every id is followed by one of two others, far apart: one bit each, when known.
    random = np.random.default_rng(5)
    ids = [7]
    pool = random.integers(0, 50_000, 300)
    after = pool[random.integers(0, 300, (50_000, 2))]
    for choice in random.integers(0, 2, 60_000):
        ids.append(int(after[ids[-1], choice]))
    blocks = token_files.encode_blocks(np.array(ids, "<u4"))
    assert token_files.decode_blocks(blocks, len(ids)).tolist() == ids
    assert sum(map(len, blocks)) < 0.5 * len(ids)


def test_packed_sequences_hold_every_id_once(documents):
    pieces = packing.pack(documents, read_vocabulary("word_bpe_49k.json")).collect()
    expected = _ids("word_bpe_49k.json", 2)
    for doc, ids in expected.items():
        own = sorted((p.start, _numbers(p.ids), p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert [n for _, part, _ in own for n in part] == ids
        assert [s for s, _, _ in own] == [sum(len(part) for _, part, _ in own[:k]) for k in range(len(own))]
        assert {n for _, _, n in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        place = 0
        for offset, size in sorted((p.offset, len(p.ids) // 4) for p in pieces if p.sequence_id == sequence):
            assert offset == place
            place += size
        assert 0 < place <= 4096


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    base_failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), base_failed


def test_text_statistics(spark, documents):
    documents = documents.selectExpr("*", "'host' AS source")
    got = quality_rules.judge(documents, ["doc_id"]).collect()
    found = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got}
    assert found == {7 * k: _statistics(text) for k, text in enumerate(TEXTS)}
    assert not any(r.kept and r.base_failed for r in got)
