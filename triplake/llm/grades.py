"""Grades documents with an ordinal regression on the words they hold.

A document's score is the sum of shared weights over its distinct words and runs of punctuation, each
hashed to one of ``BUCKETS``. Ordered thresholds cut the score into grades: P(grade <= k) = sigmoid(threshold_k - score).
From these follow the expected grade and the probability of a grade or better, by which documents are
selected.

The model is fitted on at most ``rows`` labelled documents, those with the smallest key hashes. Only
their bucket numbers reach the fitting process, at most a megabyte a document. A bucket gets a weight only
if at least ``RARE`` of these documents hold it and their grades differ from the others' by ``CLEAR``
standard errors, so that words without bearing on the grade add no noise.

Null and empty texts score 0. Null grades and labels without a document are left out of the fit.
Repeated rows are graded alike. Without any labelled document every score is 0 and the thresholds stay
where they start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Memo

BUCKETS = 1 << 18
RARE = 5
CLEAR = 4.0
PUNCTUATION = bytes.maketrans(b'.,;:!?"()', b" " * 9)
LETTERS = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
NO_LETTERS = bytes.maketrans(LETTERS, b" " * len(LETTERS))


def distinct_words(text: bytes) -> set[bytes]:
    """Lower-case words without common punctuation, and the runs of punctuation."""
    return {*text.lower().translate(PUNCTUATION).split(), *text.translate(NO_LETTERS).split()}


def bucket(word: bytes) -> int:
    return crc32(word) % BUCKETS


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= k) for each score and each grade but the highest."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -60, 60)))


def slopes(below: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each sample's log likelihood: its slope by the score, and by the thresholds above and below."""
    each, ends = np.arange(len(grades)), np.ones((len(grades), 1))
    below = np.hstack([0 * ends, below, ends])
    upper, lower = below[each, grades + 1], below[each, grades]
    chance = np.maximum(upper - lower, 1e-12)
    return upper + lower - 1, upper * (1 - upper) / chance, -lower * (1 - lower) / chance


def fit(samples: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 200, rate: float = 0.1,
        penalty: float = 1e-4) -> GradeModel:
    """Maximise the likelihood of the grades by Adam over all samples at each step."""
    n = len(samples)
    shares = (np.bincount(grades, minlength=levels).cumsum()[:-1] + np.arange(1, levels)) / (n + levels)
    thresholds = np.log(shares / (1 - shares))  # the best ones while all weights are 0
    held = np.concatenate([*samples, np.zeros(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(n), [len(s) for s in samples])
    slope = slopes(GradeModel(np.zeros(0), thresholds).at_most(np.zeros(n)), grades)[0]
    times = np.bincount(held, minlength=BUCKETS)
    errors = np.sqrt(np.maximum(times, 1) * (slope.var() if n else 1) + 1e-12)
    used = (times >= RARE) & (np.abs(np.bincount(held, slope[row], minlength=BUCKETS)) >= CLEAR * errors)
    held, row = held[used[held]], row[used[held]]
    cuts = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])  # logs of gaps keep the order
    weights, moments = np.zeros(BUCKETS), np.zeros((2, BUCKETS + levels - 1))
    for step in range(1, steps + 1 if len(held) else 1):
        scores = np.bincount(row, weights[held], minlength=n)
        slope, above, under = slopes(GradeModel(weights, thresholds).at_most(scores), grades)
        by_threshold = (np.bincount(grades, above, minlength=levels)[:-1] + np.bincount(grades, under, minlength=levels)[1:])
        by_cut = by_threshold[::-1].cumsum()[::-1] * np.concatenate([[1.0], np.exp(cuts[1:])])
        up = np.concatenate([np.bincount(held, slope[row], minlength=BUCKETS) / n - penalty * weights, by_cut / n])
        moments[0] += 0.1 * (up - moments[0])
        moments[1] += 0.01 * (up * up - moments[1])
        move = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights += move[:BUCKETS]
        cuts += move[BUCKETS:]
        thresholds = np.concatenate([cuts[:1], cuts[0] + np.exp(cuts[1:]).cumsum()])
    return GradeModel(weights, thresholds)


def word_buckets(text: Column) -> Column:
    """Buckets of each text's distinct words, as unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([np.array([bucket(w) for w in distinct_words(t.as_py())], "<u4").tobytes()
                            for t in texts], pa.binary())

    return buckets(F.coalesce(text, F.lit("")).cast("binary"))


def fit_grades(labelled: DataFrame, levels: int, key: str = "doc_id", text: str = "text", grade: str = "grade",
               rows: int = 20_000) -> GradeModel:
    """Fit on rows with a text and a grade from 0 to ``levels`` - 1."""
    labelled = labelled.filter(F.col(grade).between(0, levels - 1))
    chosen = labelled.select(key).orderBy(F.xxhash64(key), key).limit(rows)  # without texts, which only these need
    sample = (labelled.join(F.broadcast(chosen), key, "left_semi")
              .select(word_buckets(F.col(text)).alias("buckets"), F.col(grade).cast("int").alias("grade")).collect())
    return fit([np.frombuffer(r["buckets"], "<u4") for r in sample], np.array([r["grade"] for r in sample], int), levels)


def graded(text: Column, model: GradeModel, at_least: int) -> Column:
    """Expected grade of each text, and its probability of the grade ``at_least`` or a better one."""
    weights, thresholds = model.weights.astype(np.float32), model.thresholds
    kind = pa.struct([("expected_grade", pa.float64()), ("tail_probability", pa.float64())])

    @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = Memo(lambda word: float(weights[bucket(word)]))
        for texts in batches:
            scores = np.empty(len(texts))
            for i, t in enumerate(texts):
                of.trim()
                scores[i] = sum(map(of.__getitem__, distinct_words(t.as_py())))
            above = 1 - GradeModel(weights, thresholds).at_most(scores)
            columns = [pa.array(above.sum(axis=1)), pa.array(above[:, at_least - 1])]
            yield pa.StructArray.from_arrays(columns, fields=list(kind))

    return grade(F.coalesce(text, F.lit("")).cast("binary"))
