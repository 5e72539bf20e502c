"""Finds periodic runs of words: stretches that repeat one phrase over and over.

A run is a stretch with smallest period q (words q apart are equal) that no neighbouring word extends. Its
last two periods form a square whose halves differ in what follows them, so in the text's suffix array the
suffixes at both halves share exactly q words. The search works on plain arrays, without a suffix tree:

* Only texts that hold some long phrase twice can have a run, and only these get a suffix array. It comes
  from prefix doubling, whose ranks also tell how many words two suffixes share.
* Each boundary between neighbours in the array splits the suffixes that share its number of words, d, into
  two sides. For each suffix i of the smaller side, the inverse array tells whether i + d or i - d lies on
  the other side. If so, a square of period d starts at the first of the two.
* A square is moved to the left as long as its words repeat, which gives the run. Squares of several periods
  give the same run, and the smallest period is kept.

Whole texts are searched, in memory that grows with the longest text: about 150 bytes a word for texts that
repeat themselves. Null and empty texts have no words and no runs. Repeated rows are treated alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import window_hashes, word_hashes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("kept", pa.string())])
AT_ONCE = 1 << 20


def prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    Each has one more entry, lower than all others, for the empty suffix.
    """
    levels, width = [np.append(np.unique(codes, return_inverse=True)[1], -1)], 1
    while levels[-1].max(initial=0) < len(codes) - 1:
        ranks = levels[-1]
        after = np.full(len(codes), -1)
        after[:-width] = ranks[width:-1]
        pairs = ranks[:-1] * (len(codes) + 1) + after + 1
        order = np.argsort(pairs, kind="stable")
        new = np.empty(len(codes) + 1, np.int64)
        new[order] = np.append(0, np.cumsum(np.diff(pairs[order]) != 0))
        new[-1] = -1
        levels.append(new)
        width *= 2
    return levels


def shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` on, or just before them; ``a`` is before ``b`` then."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks, width = levels[level], 1 << level
        if backwards:
            first = a - length - width
            same = (first >= 0) & (ranks[np.maximum(first, 0)] == ranks[np.maximum(first, 0) + b - a])
        else:
            same = ranks[a + length] == ranks[b + length]
        length[same] += width
    return length


def splits(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary, where the suffixes that share its number of words begin on the left and end on the right."""
    left, right, open_ = [0] * len(lcp), [len(lcp)] * len(lcp), [0]
    for j in range(1, len(lcp)):
        depth = lcp[j]
        while lcp[open_[-1]] > depth:
            right[open_.pop()] = j
        left[j] = open_[-1]
        open_.append(j)
    return np.array(left), np.array(right)


def squares(order: np.ndarray, place: np.ndarray, lcp: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of all squares whose halves are followed by different words."""
    n = len(order)
    left, right = splits(lcp.tolist())
    node = np.flatnonzero((lcp > 0) & (2 * lcp <= n))
    left, right, depth = left[node], right[node], lcp[node]
    small_left = node - left < right - node
    start, size = np.where(small_left, left, node), np.minimum(node - left, right - node)
    low, high = np.where(small_left, node, left), np.where(small_left, right, node)
    ends = np.cumsum(size)
    first = 0
    while first < len(node):
        last = max(first + 1, np.searchsorted(ends, ends[first] - size[first] + AT_ONCE))
        which = np.repeat(np.arange(first, last), size[first:last])
        offset = np.arange(len(which)) - (ends - size)[which] + (ends[first] - size[first])
        suffix, d = order[start[which] + offset], depth[which]
        for other, begin in ((suffix + d, suffix), (suffix - d, suffix - d)):
            inside = (other >= 0) & (other < n)
            at = place[np.where(inside, other, 0)]
            hit = inside & (low[which] <= at) & (at < high[which])
            yield begin[hit], d[hit]
        first = last


def runs(codes: np.ndarray, least_words: int, least_times: int) -> np.ndarray:
    """Start, length and period of each run, by start and period; equal words have equal codes."""
    n = len(codes)
    levels = prefix_ranks(codes)
    place = levels[-1][:-1]
    order = np.empty(n, np.int64)
    order[place] = np.arange(n)
    lcp = np.append(0, shared(levels, order[:-1], order[1:]))
    found = [np.empty((0, 3), np.int64)]
    for start, period in squares(order, place, lcp):
        back = shared(levels, start, start + period, backwards=True)
        length = back + 2 * period
        fits = (length >= least_words) & (length >= least_times * period)
        found.append(np.column_stack([start - back, length, period])[fits])
    found = np.concatenate(found)
    found = found[np.lexsort(found.T[::-1])]
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)  # the same run by a larger period
    found = found[~again]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(text: Column, least_words: int = 24, least_times: int = 3) -> Column:
    """A struct of each text's ``n_words``, its ``runs`` and the words ``kept`` once runs are cut to one period.

    Runs have at least ``least_words`` words and ``least_times`` (2 or more) periods. Their ``start`` is a
    word's number, from 0. Kept words are joined by one space.
    """
    phrase = -(-least_words * (least_times - 1) // least_times)  # a run holds one of this length twice

    def search(text: bytes) -> tuple[int, list[dict], str]:
        words, found = text.split(), []
        if len(words) >= least_words:
            phrases = np.sort(window_hashes(word_hashes(text), phrase))
            if (phrases[1:] == phrases[:-1]).any():
                number: defaultdict[bytes, int] = defaultdict()
                number.default_factory = number.__len__
                codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                found = runs(codes, least_words, least_times).tolist()
        if not found:
            return len(words), [], b" ".join(words).decode()
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            edges[start + period] += 1
            edges[start + length] -= 1
        kept = compress(words, np.cumsum(edges[:-1]) == 0)
        return len(words), [dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(kept).decode()

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, kept: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = list(zip(*(search(t.as_py()) for t in texts))) or [[]] * 3
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], fields=list(FOUND))

    # Declared nondeterministic so that each text is searched once, however many of its results are used.
    return find.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))
