"""Words of many texts at once, as NumPy arrays over an Arrow string column.

The text operators need the words of every document, and a Python loop over words would
dominate their cost. Here the UTF-8 bytes of a whole Arrow batch are classified, split and
hashed by array operations. Equal words have equal 64-bit hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time, each of which takes about 40 in memory; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: ASCII white space: space and \t \n \v \f \r.
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words are everything between white space.
SPACED_WORDS = ~SPACE
#: Words are letters and digits; every byte beyond ASCII belongs to a word.
ALNUM_WORDS = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
#: First bytes of characters, to count code points.
CHARACTERS = (_BYTES & 0xC0) != 0x80

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums and low bits behave like random ones."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * _ODD)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


@dataclass
class Texts:
    """A run of documents: their bytes and where each begins (one bound more than documents)."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes per document."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def hash_parts(self, start: np.ndarray, inside: np.ndarray, fold_case: bool) -> np.ndarray:
        """Hash of the bytes flagged ``inside`` from each start to the next one."""
        if not len(start):
            return np.zeros(0, np.uint64)
        length = np.diff(np.append(start, len(self.data)))
        at = np.arange(start[0], len(self.data)) - np.repeat(start, length)
        powers = np.cumprod(np.full(int(length.max()), _ODD, np.uint64))
        values = (_FOLDED if fold_case else _EXACT)[self.data[start[0]:]] * powers[at]
        values[~inside[start[0]:]] = 0
        return mix(np.add.reduceat(values, start - start[0]))


@dataclass
class Words:
    """Words in text order: their document, first byte, byte after the last, and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of each run of ``size`` words within a document."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _ODD + self.hash[k:k + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return first, mix(total[first])

    def beginnings(self, texts: Texts, letters: int) -> tuple[np.ndarray, np.ndarray]:
        """Index and hash of the first ``letters`` characters of each longer word; A-Z count as a-z."""
        characters = np.flatnonzero(CHARACTERS[texts.data])
        after = np.searchsorted(characters, self.start) + letters
        longer = np.flatnonzero(after < np.searchsorted(characters, self.end))
        total = np.zeros(len(longer), np.uint64)
        size = characters[after[longer]] - self.start[longer]
        for k in range(int(size.max(initial=0))):
            more = size > k
            total[more] = total[more] * _ODD + _FOLDED[texts.data[self.start[longer[more]] + k]]
        return longer, mix(total + np.uint64(letters))


def find_words(texts: Texts, word_bytes: np.ndarray = SPACED_WORDS, fold_case: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each document; ``fold_case`` lower-cases A-Z."""
    inside = word_bytes[texts.data]
    begins = np.zeros(len(inside) + 1, bool)
    begins[texts.bounds] = True  # words never run from one document into the next
    first = inside & (begins[:-1] | np.concatenate(([True], ~inside[:-1])))
    last = inside & (begins[1:] | np.concatenate((~inside[1:], [True])))
    start = np.flatnonzero(first)
    doc = np.searchsorted(texts.bounds, start, side="right") - 1
    return Words(doc, start, np.flatnonzero(last) + 1, texts.hash_parts(start, inside, fold_case))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Whole documents of a string column, about ``size`` bytes at a time, with the first row's number.

    A missing text counts as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        own = bounds[row:stop + 1]
        yield row, Texts(data[own[0]:own[-1]], own - own[0])
        row = stop
