"""Token ids of whole texts, word by word, by a vocabulary that lower-cases and drops white space."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from string import punctuation

CACHED_WORDS = 600_000
_MARKS = punctuation.encode()
_LATIN_LETTERS = re.compile("[a-zß-öø-ÿ]+")
# Byte-level vocabularies write bytes without a visible sign of their own as the characters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_WRITTEN = {byte: 0x100 + place for place, byte in enumerate(_HIDDEN)}


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit integers, kept for the next time a word comes up.

    Neither white space nor the border between a letter or digit and a punctuation mark lies inside a token.
    So a text's ids are those of its words in a row, and a word's are those of its lower-case stem and of the
    marks behind it. A stem of plain letters is one unit to the vocabulary and skips the tokenizer's search for
    units, which costs far more than the merges.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.merge = tokenizer.encode_batch_fast, tokenizer.model.tokenize
        self.marks: dict[bytes, bytes] = {}

    def _encoded(self, text: str) -> bytes:
        return array("I", self.encode([text], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        text = stem.decode("utf-8", "replace")
        low = text.lower()
        if _LATIN_LETTERS.fullmatch(low):
            unit = low if low.isascii() else low.encode().decode("latin-1").translate(_WRITTEN)
            ids = array("I", [token.id for token in self.merge(unit)]).tobytes()
        elif b"<|" in word or not low or not low[-1].isalnum():
            # Special tokens end in marks of their own, and a lower-cased letter may end in a combining mark.
            stem, ids = word, self._encoded(word.decode("utf-8", "replace"))
        else:
            ids = self._encoded(text)
        if marks := word[len(stem) :]:
            if marks not in self.marks:
                self.marks[marks] = self._encoded(marks.decode())
            ids += self.marks[marks]
        self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """The ids of a whole text; one without words has none."""
        for kept in (self, self.marks):
            if len(kept) > CACHED_WORDS:
                kept.clear()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_tokens(path: str) -> WordTokens:
    """One vocabulary per worker process, which serves many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)
