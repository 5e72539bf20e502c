"""Exact token counts of whole texts under a byte-level BPE vocabulary, without producing tokens.

Each piece of the pre-tokeniser starts as a linked list of byte symbols. A heap gives the adjacent
pair of lowest merge rank (leftmost first); merging it unlinks one symbol. What is left when no pair
has a rank is the count: initial symbols minus merges. Pieces repeat, so each is merged once while
it stays in memory.

Null texts count as empty and empty texts have 0 tokens. Repeated rows and other columns pass
through. A special token's string inside a text counts as one token, as the vocabulary's own
library reads it by default.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import Memo, kept_by_worker

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The byte-level vocabularies' split pattern, with white space spelled out.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts tokens under the merges of one vocabulary file's text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        numbers: dict[str, int] = {}
        number = lambda symbol: numbers.setdefault(symbol, len(numbers))
        self.first = [number(symbol) for symbol in byte_symbols()]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(number(left) << 32 | number(right), rank)
            self.merged.append(number(left + right))
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.pieces = regex.compile(PIECES)
        self.counts = Memo(self.merge)

    def merge(self, piece: str) -> int:
        """Symbols left of one piece after all merges."""
        symbols = [self.first[b] for b in piece.encode()]
        left = len(symbols)
        if left == 1:
            return 1
        ranks, merged = self.ranks, self.merged
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        heap = [(rank, i) for i, rank in enumerate(map(ranks.get, map(
            lambda a, b: a << 32 | b, symbols, symbols[1:]))) if rank is not None]
        heapify(heap)
        end = left
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= end or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the pair has gone into another merge since
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            left -= 1
            if k < end:
                before[k] = i
                if (new := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heappush(heap, (new, h))
        return left

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        self.counts.trim()
        total, parts = 0, [text]
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            total = len(parts) - 1
        for part in parts:
            total += sum(map(self.counts.__getitem__, self.pieces.findall(part)))
        return total


@kept_by_worker
def counter(vocabulary: str) -> MergeCounter:
    return MergeCounter(vocabulary)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Tokens of each text as a long.

    ``vocabulary_path`` names a byte-level BPE vocabulary in tokenizer JSON form. The caller's
    process reads it once (a few MB) and sends its text along to the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text = counter(vocabulary).count
        for texts in batches:
            yield pa.array((count_text(t.as_py()) for t in texts), pa.int64(), size=len(texts))

    return count(text)
