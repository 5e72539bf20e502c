"""Words of whole texts, and a bounded memory of what was worked out for each of them.

A word is a longest run of characters other than the space and U+0009 to U+000D. ``bytes.split()``
cuts UTF-8 text in exactly these places, so Python code takes texts as binary columns.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LONG = 200


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Memo(dict):
    """What ``make`` gives for each key asked for. ``trim`` empties it beyond ``limit`` entries.

    Keys of over ``LONG`` characters aren't kept, so memory is bounded whatever the words are.
    """

    def __init__(self, make: Callable, limit: int = 800_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= LONG:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


_latest: list[Callable] = []  # clears what this process remembers


def forget() -> None:
    """Free what this process remembers of earlier steps, which a worker would otherwise hold for good."""
    while _latest:
        _latest.pop()()
        gc.collect()  # memories may refer to themselves


def kept_by_worker(make: Callable) -> Callable:
    """Keep what ``make`` gave last between the tasks of one worker process, until a step needs another memory."""
    kept = lru_cache(maxsize=1)(make)

    @wraps(make)
    def latest(*args):
        if kept.cache_clear not in _latest:
            forget()
            _latest.append(kept.cache_clear)
        return kept(*args)

    latest.cache_clear = kept.cache_clear
    return latest


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


_SEPARATORS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_STEP = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_CHUNK = 1 << 20
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range; different numbers stay different."""
    for _ in range(2):
        numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def _steps(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, kept for the longest chunk so far."""
    global _powers
    if len(_powers[0]) < length:
        size = max(length, 2 * len(_powers[0]))
        made = []
        for factor in (_STEP, pow(_STEP, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = made[0], made[1]
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, worked out for all bytes of a stretch of text at once."""
    parts, start = [], 0
    while start < len(text):
        end = min(start + _CHUNK, len(text))
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        codes = np.frombuffer(text, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _SEPARATORS[codes], [True]]).view(np.int8)))
        up, down = _steps(len(codes))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[codes] * up[:len(codes)])])
        # Mixed, as a window adds up its words' hashes: unmixed, letters could change places between words.
        parts.append(mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, given the words' hashes."""
    count = len(words) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = (total + words[i:i + count]) * np.uint64(_STEP)
    return mixed(total)
