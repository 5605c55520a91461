"""Token ids of many texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa

from indicata.llm.fingerprints import text_bytes

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r"  |[^\S ] | [^\S ]|^ | $")
_MOST_PIECES = 1_000_000
_LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF"
_WORD_AND_MARKS = re.compile(rf"( ?[{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")

_LETTER, _DIGIT, _MARK, _QUOTE = 1, 2, 4, 8
_KINDS = np.zeros(256, np.uint8)
_KINDS[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
_KINDS[[c for c in range(128) if chr(c).isdigit()]] = _DIGIT
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = _MARK
_KINDS[ord("'")] = _QUOTE


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file. It travels with the job, so executors
    need no copy of the folder, which defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TokenEncoder:
    """Encodes texts piece by piece and keeps the ids of pieces seen before.

    Texts are cut at single spaces between words, where no token of the two
    supported kinds begins earlier and ends later. With ``keep_spaces`` a space
    belongs to the word after it (byte-level vocabularies); without, white space
    is dropped (vocabularies of whole words and word ends).

    Both kinds keep a run of letters together and part it from punctuation marks
    after it. So a plain Latin word goes to the vocabulary's merges directly, with its
    letters written as the vocabulary writes each of them; all other pieces take the
    library's way for whole texts.
    """

    def __init__(self, vocabulary: str, end_id: int, keep_spaces: bool):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.end = _packed([end_id])
        self.keep_spaces = keep_spaces
        self.known: dict[str, bytes] = {}
        added = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added)) if added else None
        letters = re.findall(f"[ {_LETTERS}]", "".join(map(chr, range(256))))
        self.written = str.maketrans({letter: self._write(letter) for letter in letters})

    def _write(self, text: str) -> str:
        """``text`` as the vocabulary's merges expect it."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def pieces(self, text: str) -> list[str]:
        if not self.keep_spaces:
            return text.split(" ")
        if _ODD_SPACE.search(text) is None:
            words = text.split(" ")
        else:
            words = _INNER_SPACE.split(text)
        return [words[0], *[" " + word for word in words[1:]]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian 32-bit numbers."""
        if len(self.known) > _MOST_PIECES:
            self.known.clear()
        cut = [self.pieces(text or "") for text in texts]
        self._learn({piece for pieces in cut for piece in pieces if piece not in self.known})
        ids = self.known.__getitem__
        return [b"".join(map(ids, pieces)) + self.end for pieces in cut]

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text's followed by the end id, and how
        many each text has."""
        if not self.keep_spaces:
            made = self.encode(texts.to_pylist())
            return np.frombuffer(b"".join(made), "<u4"), np.array([len(x) // 4 for x in made], np.int64)
        data, ends = text_bytes(texts)
        starts = self._cuts(data, ends)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        if len(self.known) > _MOST_PIECES:
            self.known.clear()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(words).difference(self.known))
        made = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, made), np.int64, len(made)) // 4
        # Every text ends with a piece of its own, the end id.
        last = np.searchsorted(starts, ends[1:])
        order = np.insert(pieces.indices.to_numpy(), last, len(made))
        stored = np.frombuffer(b"".join([*made, self.end]), "<u4")
        sizes = np.append(sizes, 1)
        begin, count = (np.cumsum(sizes) - sizes)[order], sizes[order]
        total = np.cumsum(count)
        ids = stored[np.repeat(begin - total + count, count) + np.arange(total[-1] if len(total) else 0)]
        return ids, np.diff(total[last + np.arange(len(last))], prepend=0)

    def _cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin in texts that lie end to end: at a single space or line
        break between words, and between letters or digits and marks. No token of a
        byte-level vocabulary reaches over these, but for those it adds as a whole."""
        kinds = _KINDS[data]
        accented = np.flatnonzero(data[:-1] == 0xC3)  # À to ÿ, with × and ÷ among them
        accented = accented[data[accented + 1] & 0xDF != 0x97]
        kinds[accented] = kinds[accented + 1] = _LETTER
        cut = np.zeros(len(data) + 1, bool)
        left, right = kinds[:-1], kinds[1:]
        cut[1:-1] = (left & (_LETTER | _DIGIT) != 0) & (right == _MARK) | (left == _MARK) & (right == _LETTER)
        spaces = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
        spaces = spaces[(kinds[spaces - 1] != 0) & (kinds[spaces + 1] & (_LETTER | _DIGIT | _MARK) != 0)]
        cut[spaces] = True
        cut[spaces[data[spaces] == 0x0A] + 1] = True
        if self.added:
            for found in self.added.finditer(data):
                cut[found.start() + 1 : found.end()] = False
        cut[ends[:-1][np.diff(ends) > 0]] = True
        return np.flatnonzero(cut[:-1])

    def _learn(self, new: set[str]) -> None:
        known = self.known
        words, others = [], set()
        for piece in new:
            found = _WORD_AND_MARKS.fullmatch(piece)
            if found is None:
                others.add(piece)
                continue
            word, marks = found.groups()
            words.append((piece, word, marks))
            if marks and marks not in known:
                others.add(marks)
        rest = list(others)
        for k in range(0, len(rest), 10_000):
            part = rest[k : k + 10_000]
            for piece, made in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[piece] = _packed(made.ids)
        fresh = list({word for _, word, _ in words if word not in known})
        written = "\n".join(fresh).translate(self.written).split("\n")
        merge = self.merges.tokenize
        for word, letters in zip(fresh, written):
            known[word] = _packed([token.id for token in merge(letters)])
        for piece, word, marks in words:
            if marks:
                known[piece] = known[word] + known[marks]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
