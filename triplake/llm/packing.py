"""Packs tokenised documents into training sequences of equal attention cost.

A piece of n tokens costs n + n² / ``BALANCE``: a linear part for the dense layers and a quadratic
part for attention within the document. Each task packs its documents window by window: pieces go,
longest first, to the sequence of lowest cost so far that still has room. The window's sequences
hold exactly its tokens, so when no sequence has room for a piece it is cut to fill the emptiest
ones. What a task has left at its end fills sequences whose lengths are powers of two, so no
sequence needs padding.

Tasks only hold one window (and at least one document) at a time, and nothing is shuffled. Sequence
ids are unique across tasks, not gapless. Null and empty texts consist of the end token alone.
Repeated rows are packed once each. Null keys are kept. Other columns are not carried along.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .token_counts import byte_symbols
from .words import Memo, kept_by_worker, small_batches

WIDTH = 4  # bytes of a token id
#: Latin letters, then ASCII marks. Composed letters only, so that normal forms and lower case are plain.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: How vocabularies that cut such words between letters and marks describe it.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: Tokens at which the quadratic part of a piece's cost equals its linear part.
BALANCE = 4096


class Piece(NamedTuple):
    key: object
    start: int
    ids: memoryview
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * WIDTH
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])

    @property
    def length(self) -> int:
        return len(self.ids) // WIDTH


def cuts_simply(spec: dict) -> bool:
    """The vocabulary lower-cases a ``SIMPLE`` word and merges its letters and its marks apart, as they are."""
    return (spec.get("normalizer") == NORMALIZER and spec.get("pre_tokenizer") == PRE_TOKENIZER
            and not any(SIMPLE.fullmatch("a" + token["content"]) for token in spec.get("added_tokens", ())))


@kept_by_worker
def encoded_words(vocabulary: str, remembered: int) -> Memo:
    """Token ids of UTF-8 words as little-endian unsigned 32-bit bytes, about ``remembered`` of them kept.

    Most words are letters with or without marks behind them. Where the vocabulary cuts these simply, they go
    straight to its merges, which takes less than half the time.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    encode, merge = tokenizer.encode, tokenizer.model.tokenize
    simple = SIMPLE.fullmatch if cuts_simply(json.loads(vocabulary)) else lambda word: None
    shown = str.maketrans({chr(byte): symbol for byte, symbol in enumerate(byte_symbols())})

    @lru_cache(maxsize=10_000)
    def merged_marks(marks: str) -> list[int]:
        return [token.id for token in merge(marks)]

    def ids(word: bytes) -> bytes:
        text = word.decode()
        if not (parts := simple(text)):
            return np.array(encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        letters, marks = parts.groups()
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(shown)
        found = [token.id for token in merge(letters)]
        if marks:
            found += merged_marks(marks)
        return np.array(found, "<u4").tobytes()

    return Memo(ids, remembered)


def balance(pieces: list[Piece], capacities: list[int]) -> Iterator[tuple[int, int, Piece]]:
    """Deal pieces to sequences that have room for exactly all of them: (sequence, offset, piece)."""
    room = np.array(capacities, np.int64)
    cost = np.zeros(len(room))
    waiting = sorted(pieces, key=lambda p: -p.length)
    for piece in waiting:
        while piece is not None:
            n, rest = piece.length, None
            fits = np.flatnonzero(room >= n)
            if len(fits):
                to = fits[cost[fits].argmin()]
            else:
                to = room.argmax()
                piece, rest = piece.cut(int(room[to]))
                n = piece.length
            yield int(to), int(capacities[to] - room[to]), piece
            room[to] -= n
            cost[to] += n + n * n / BALANCE
            piece = rest


def lengths(tokens: int, capacity: int, last: bool) -> list[int]:
    """Full sequences for these tokens and, at the end, powers of two for the remainder."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if last and rest >> b & 1]


def piece_rows(dealt: list[tuple[int, int, Piece]], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    """A row for each (sequence, offset, piece)."""
    # Ids go as bytes: Arrow never frees a memoryview that it made an array from.
    rows = [(p.key, p.start, p.length, bytes(p.ids), p.doc_tokens, to, offset) for to, offset, p in dealt]
    types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 4096,
                   key: str = "doc_id", text: str = "text", window: int = 1 << 20,
                   remembered: int = 800_000) -> DataFrame:
    """One row per piece: key, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit token ids. The vocabulary, in tokenizer JSON form,
    must be one that drops white space before it splits, so that words can be encoded one by one. A worker
    keeps the ids of about ``remembered`` words: fewer take less memory and more time.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([
        T.StructField(key, source.schema["key"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, tokens = encoded_words(vocabulary, remembered), [], 0
        next_id = TaskContext.get().partitionId() << 33
        key_type = None

        def packed(pieces: list[Piece], last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            sizes = lengths(sum(p.length for p in pieces), capacity, last)
            dealt = [(next_id + to, offset, piece) for to, offset, piece in balance(pieces, sizes)]
            next_id += len(sizes)
            for i in range(0, len(dealt), 4096):
                yield piece_rows(dealt[i:i + 4096], key_type, schema.names)

        for batch in small_batches(batches):
            key_type = batch.schema.field(0).type
            words.trim()
            for k, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(b"".join(map(words.__getitem__, content.as_py().split())) + end)
                held.append(Piece(k, 0, ids, len(ids) // WIDTH))
                tokens += held[-1].length
                if tokens >= max(window, capacity):
                    over, rest = tokens % capacity, []
                    while over:  # the newest tokens wait for the next window
                        piece = held.pop()
                        if piece.length > over:
                            piece, waits = piece.cut(piece.length - over)
                            held.append(piece)
                            piece = waits
                        over -= piece.length
                        rest.append(piece)
                    yield from packed(held, last=False)
                    held, tokens = rest, sum(p.length for p in rest)
        if held:
            yield from packed(held, last=True)

    return source.mapInArrow(pack, schema)
