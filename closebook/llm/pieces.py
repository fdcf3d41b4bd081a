"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

The ids are those that the library gives for the whole text. A BPE segmentation has a local
form: pieces follow each other validly exactly if each neighbouring pair, encoded alone, stays
that pair. The segmentation of a text is its only valid chain of pieces. It is therefore the
best path of a lattice whose steps weigh 0 if valid and minus infinity if not, and can be found
by a parallel scan in max-plus algebra:

1. A document of more than ``CHUNK`` characters is cut into chunks, which are spread over tasks.
   The states at a cut are the pieces that could reach or cross it. Each chunk yields a matrix
   of weights from the states at its start to those at its end.
2. Max-plus products of the matrices, which are associative, give the state at every cut.
3. With its boundary states known, each chunk is encoded on its own.

Shorter documents are a single chunk without cuts. No piece of a vocabulary used here may hold
a space after another character, so nothing crosses the start of a word.

A missing or empty text has no tokens. Repeated rows are encoded alike. An empty table gives
an empty result. Decoding returns the text; only a literal U+2581, the model's sign for a
space, comes back as a space.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from closebook.llm.columns import add_from_text, fresh_name, shared, stored

CHUNK = 1 << 15
SPACE = "▁"
# What a Python worker remembers: about 40 MB of words at most. Longer ones seldom come again.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 10
# Runs of characters between which no piece can stand: a word with the spaces before it.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Most vocabularies have no piece in which a Latin letter is next to a digit or sign. Words then end there too.
_LETTER, _SIGN = "A-Za-zÀ-ÖØ-öø-ÿ", r"\x00-\x40\x5B-\x60\x7B-\x7F"
_MIXED = re.compile(f"[{_LETTER}][{_SIGN}]|[{_SIGN}][{_LETTER}]")
_PART = re.compile(f"{SPACE}*[{_LETTER}]++(?=[{_SIGN}{SPACE}]|\\Z)|{SPACE}*[{_SIGN}]++(?=[{_LETTER}{SPACE}]|\\Z)|{_WORD.pattern}")


class _Remembered(dict):
    """Ids of short words, as bytes of 32-bit integers."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids
# Model fields add_dummy_prefix and remove_extra_whitespaces, set to false: appended to a
# serialized model, they replace its own, so that parts of a text can be encoded as they are.
_AS_IT_IS = b"\x1a\x04\x18\x00\x20\x00"


class PieceEncoder:
    """A SentencePiece BPE model that keeps texts as they are, apart from marking spaces."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def whole(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def part(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model + _AS_IT_IS)

    @cached_property
    def vocabulary(self) -> dict[str, int]:
        pieces = {self.part.id_to_piece(i): i for i in range(self.part.get_piece_size())
                  if not (self.part.is_control(i) or self.part.is_unknown(i) or self.part.is_byte(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces that cross the start of a word")
        return pieces

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.vocabulary))

    @cached_property
    def _words(self) -> _Remembered:
        return _Remembered(self.part.encode)

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        """Cuts a marked text where no piece can stand."""
        return (_WORD if any(map(_MIXED.search, self.vocabulary)) else _PART).findall

    @cached_property
    def _follows(self) -> dict[tuple[str, str], bool]:
        return {}

    def marked(self, text: str | None) -> str:
        """A text as the model sees it."""
        return SPACE + text.replace(" ", SPACE) if text else ""

    def encode(self, marked: str) -> np.ndarray:
        """Ids of a marked text, or of a part of one that begins and ends between pieces."""
        words = self._words
        if len(words) > REMEMBERED_WORDS:
            words.clear()
        return np.frombuffer(b"".join(map(words.__getitem__, self._split(marked))), np.int32)

    def _ids(self, piece: str) -> list[int]:
        known = self.vocabulary.get(piece)
        return self.part.encode(piece) if known is None else [known]

    def _may_follow(self, before: str, after: str) -> bool:
        pair = before, after
        if pair not in self._follows:
            if len(self._follows) > REMEMBERED_WORDS:
                self._follows.clear()
            self._follows[pair] = self.part.encode(before + after) == self._ids(before) + self._ids(after)
        return self._follows[pair]

    def states(self, marked: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of each piece that holds the character before ``cut``."""
        return [(start, end) for start in range(max(0, cut - self.longest), cut)
                for end in range(cut, min(len(marked), start + self.longest) + 1)
                if end == start + 1 or marked[start:end] in self.vocabulary]

    def transfer(self, marked: str, low: int, high: int) -> np.ndarray:
        """Max-plus matrix of a chunk: 0 where valid pieces lead from a state at ``low`` to one at ``high``.

        ``marked`` holds the chunk and its surroundings. A chunk at the start of a text has one state.
        """
        entries = self.states(marked, low) or [(low, low)]
        reached: dict[int, dict[int, int]] = defaultdict(dict)  # piece end, piece start: entries, as bits
        for bit, (start, end) in enumerate(entries):
            reached[end][start] = 1 << bit
        last_word = next((i for i in range(high - 1, low, -1) if self._word_starts(marked, i)), low)
        at = low
        while at < high:
            before = reached.pop(at, None)
            if before and at < last_word and self._word_starts(marked, at):
                # Every chain passes here and goes on alike, up to the last word.
                alive = 0
                for bits in before.values():
                    alive |= bits
                reached.clear()
                reached[last_word][last_word] = alive
                at = last_word
                continue
            for end in range(at + 1, min(len(marked), at + self.longest) + 1) if before else ():
                piece = marked[at:end]
                if end == at + 1 or piece in self.vocabulary:
                    alive = 0
                    for start, bits in before.items():
                        if start == at or self._may_follow(marked[start:at], piece):
                            alive |= bits
                    if alive:
                        reached[end][at] = alive
            at += 1
        exits = [reached[end].get(start, 0) for start, end in self.states(marked, high)]
        return np.array([[0.0 if bits >> bit & 1 else -np.inf for bits in exits] for bit in range(len(entries))])

    @staticmethod
    def _word_starts(marked: str, at: int) -> bool:
        return at > 0 and marked[at] == SPACE != marked[at - 1]


def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product: the best weights through both chunks."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the end of each chunk on the best path through all of them."""
    forward = list(accumulate(matrices, compose))
    path = [int(forward[-1][0].argmax())]
    for before, matrix in zip(forward[-2::-1], matrices[:0:-1]):
        path.append(int((before[0] + matrix[:, path[-1]]).argmax()))
    return path[::-1]


def _cuts(length: int, chunk: int, longest: int) -> list[int]:
    """Chunk bounds; the last chunk is longer than any piece."""
    return [*range(0, max(1, length - longest), chunk), length]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one chunk is unpacked at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]


def _encode_giants(docs: DataFrame, own_encoder: Callable[[], PieceEncoder], text: str, name: str, chunk: int) -> DataFrame:
    """``docs``, which are long, with their tokens; chunks are encoded in parallel."""
    # Rows with equal text have the same tokens.
    key = fresh_name(docs, "document")
    docs = docs.withColumn(key, F.sha2(text, 256))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, value in zip(*(column.to_pylist() for column in batch.columns)):
                marked, edge = own_encoder().marked(value), own_encoder().longest
                bounds = _cuts(len(marked), chunk, edge)
                for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    start = max(0, low - edge)
                    yield pa.RecordBatch.from_pylist([{
                        "document": document, "chunk": number, "marked": marked[start:high + edge],
                        "low": low - start, "high": high - start}], schema)

    schema = pa.schema([("document", pa.string()), ("chunk", pa.int32()), ("marked", pa.string()), ("low", pa.int32()), ("high", pa.int32())])
    chunks = stored(docs.select(key, text).dropDuplicates([key]).mapInArrow(cut, "document string, chunk int, marked string, low int, high int")
                    .repartition("document", "chunk"), "text-chunks")

    weights = pa.schema([("document", pa.string()), ("chunk", pa.int32()), ("weights", pa.list_(pa.float64())), ("beyond", pa.list_(pa.int32()))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            part = row["marked"], row["low"], row["high"]
            beyond = [end - row["high"] for _, end in own_encoder().states(row["marked"], row["high"])]
            yield pa.RecordBatch.from_pylist([{**row, "weights": own_encoder().transfer(*part).ravel(), "beyond": beyond}], weights)

    def scan(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        path = best_states([np.reshape(w, (-1, len(b))) for w, b in zip(frame.weights, frame.beyond)])
        ends = [int(beyond[state]) for beyond, state in zip(frame.beyond, path)]
        return pd.DataFrame({"document": frame.document, "chunk": frame.chunk, "skip": [0, *ends[:-1]], "beyond": ends})

    matrices = chunks.mapInArrow(weigh, "document string, chunk int, weights array<double>, beyond array<int>")
    bounds = matrices.groupBy("document").applyInPandas(scan, "document string, chunk int, skip int, beyond int")

    tokens = pa.schema([("document", pa.string()), ("chunk", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = row["marked"][row["low"] + row["skip"]:row["high"] + row["beyond"]]
            yield pa.RecordBatch.from_pylist([{**row, "ids": own_encoder().encode(own)}], tokens)

    encoded = (chunks.join(bounds, ["document", "chunk"]).mapInArrow(backtrace, "document string, chunk int, ids array<int>")
               .groupBy("document").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
               .select(F.col("document").alias(key), F.flatten("parts.ids").alias(name)))
    return docs.join(encoded, key).drop(key)


def encode_pieces(docs: DataFrame, encoder: PieceEncoder, text: str = "text", name: str = "tokens", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the column ``name``, the piece ids of each text, in place of one that it may have."""
    docs = docs.drop(name)
    own_encoder = shared(docs.sparkSession, encoder)

    def encode(rows: pa.RecordBatch, _) -> list[pa.Array]:
        ids = [own_encoder().encode(own_encoder().marked(x)) for x in rows.column(text).to_pylist()]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids)))]

    giant = F.coalesce(F.char_length(text), F.lit(0)) > chunk
    return (add_from_text(docs.where(~giant), text, f"{name} array<int>", encode)
            .unionByName(_encode_giants(docs.where(giant), own_encoder, text, name, chunk)))


def decode_pieces(encoded: DataFrame, encoder: PieceEncoder, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``name``, the text that its ids spell."""
    own_encoder = shared(encoded.sparkSession, encoder)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([own_encoder().whole.decode(x.tolist()) if len(x) else "" for x in ids], dtype=object)

    return encoded.withColumn(name, decode(tokens))
