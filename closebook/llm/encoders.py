"""Tokenizers as values that Spark can broadcast.

A corpus repeats its words, so each Python worker encodes a word once and remembers the
result. The memory of words is bounded and starts anew when full; results do not depend on it.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

REMEMBERED_WORDS = 500_000

# How the vocabulary splits a lower-case word of Latin-1 characters before it merges characters.
LATIN_PARTS = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼½¾\\x09-\\x0D\\x20\\x85\\xA0]+")


class _Remembered(dict):
    """Token ids of words, as bytes of 32-bit integers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class WordEncoder:
    """A vocabulary of the ``tokenizers`` library that folds case and drops white space.

    Words between spaces then encode alike alone and in a text, whatever stands around them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def _words(self) -> _Remembered:
        tokenizer = Tokenizer.from_str(self.definition)
        model, to_bytes = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

        def merge(part: str) -> bytes:
            if not (part.isascii() and part.isprintable()):  # those stand for themselves
                part = to_bytes.pre_tokenize_str(part)[0][0]
            return array("I", [token.id for token in model.tokenize(part)]).tobytes()

        parts = _Remembered(merge)

        def encode(word: str) -> bytes:
            # New words are mostly known parts in a new order, such as numbers and punctuation.
            if (word.isascii() or max(word) <= "\xFF") and "<|" not in word:
                if len(parts) > REMEMBERED_WORDS:
                    parts.clear()
                return b"".join(map(parts.__getitem__, LATIN_PARTS.findall(word.lower())))
            return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

        return _Remembered(encode)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as bytes of little-endian 32-bit integers."""
        words = self._words
        if len(words) > REMEMBERED_WORDS:
            words.clear()
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))
