"""Scores texts for toxicity by abusive terms, misspelled ones too, and by how the text uses them.

1. **Terms** come from labelled texts: words, and stems that many endings follow, which toxic texts hold far more
   often than others. At most ``TERMS`` are kept, each clearly telling.
2. **A trie** of these terms is run together with a Levenshtein automaton: a state holds the trie's nodes that the
   letters read so far can lead to and the fewest edits to get there. States are worked out when first met and kept,
   so a word costs one lookup a letter, and most words end in the empty state after a few. Terms of ``EDITS[0]``
   letters or more may be off by one edit, those of ``EDITS[1]`` or more by two.
3. **A window** of words around each term tells quotation from abuse: quotation marks on both sides and words of
   reporting speak for a quotation, words that address someone speak for abuse. A quoted term counts for less.
4. **A logistic regression** on the terms a text holds gives the score. A misspelled term starts from most of the
   term's own weight; labelled texts can lower it where harmless words look alike.

The model is fitted on about ``rows`` labelled texts, chosen by a hash of their key, of which only counts per term
and the terms of each text reach the fitting process. Copies count once. Rows without a label of 0 or 1 are left out. Without toxic
texts there are no terms, and all texts get the same score.

Null and empty texts get the score of a text without terms. Repeated rows are scored alike. Whole texts are read.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import Memo

TERMS = 300
#: A term is in toxic texts OFTENER times as often as in others, or more, and less likely to be so by chance than
#: about exp(-TELLING).
OFTENER, TELLING = 7, 12.0
LEAST_STEM, LONGEST = 3, 24
EDITS = 5, 9
MISSPELLED = 0.7
WINDOW = 6
QUOTED = 0.3
MARKS = "\"'`“”„«»‘’‹›"
AROUND = string.punctuation + MARKS + "¿¡…–—"
#: Words that report what others say, in English, German, French and Spanish.
REPORTING = set("said says called calls wrote word words term quote quoted sagte sagt nannte wort wörter begriff zitat "
                "dit disait appelé mot mots terme citation dijo dice llamó palabra palabras término cita".split())
#: Words that address someone, in the same languages.
ADDRESSING = set("you your you're du dich dir dein ihr euch tu toi ton ta vous votre tú te usted ustedes".split())


def bare(word: bytes) -> str:
    """A word in lower case without the punctuation around it."""
    return word.decode(errors="replace").lower().strip(AROUND)


def possible_terms(word: bytes) -> tuple[str, ...]:
    """The word and its stems, which end in ``*``."""
    word = bare(word)
    if len(word) < LEAST_STEM:
        return ()
    stems = tuple(word[:n] + "*" for n in range(LEAST_STEM, min(len(word), LONGEST)))
    return (*stems, word) if len(word) <= LONGEST else stems


class Lexicon:
    """Finds the terms that a word is, begins with, or nearly so."""

    def __init__(self, terms: list[str], most_states: int = 100_000):
        self.most_states = most_states
        self.next: list[dict[str, int]] = [{}]
        self.whole: list[int | None] = [None]
        self.stem: list[int | None] = [None]
        self.edits = [sum(len(t.rstrip("*")) >= least for least in EDITS) for t in terms]
        self.most = [0]  # edits that some term beyond a node allows
        for number, term in enumerate(terms):
            node = 0
            self.most[0] = max(self.most[0], self.edits[number])
            for letter in term.rstrip("*"):
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    for column, start in ((self.whole, None), (self.stem, None), (self.most, 0)):
                        column.append(start)
                node = self.next[node][letter]
                self.most[node] = max(self.most[node], self.edits[number])
            (self.stem if term.endswith("*") else self.whole)[node] = number
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.stems: list[list[tuple[int, int]]] = []
        self.ends: list[list[tuple[int, int]]] = []
        self.number({})  # the empty state is 0, the first one 1
        self.number({0: 0})

    def number(self, state: dict[int, int]) -> int:
        """The number of a state, given as fewest edits by node; letters left out of the word are added first."""
        open_ = list(state)
        for node in open_:
            for child in self.next[node].values():
                if state[node] + 1 <= min(self.most[child], state.get(child, 9) - 1):
                    state[child] = state[node] + 1
                    open_.append(child)
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            for found, terms in ((self.stems, self.stem), (self.ends, self.whole)):
                found.append([(terms[node], edits) for node, edits in state.items()
                              if terms[node] is not None and edits <= self.edits[terms[node]]])
        return self.numbers[key]

    def move(self, at: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[at].items():
            for there, cost in [(node, 1), *((child, int(c != letter)) for c, child in self.next[node].items())]:
                if edits + cost <= min(self.most[there], after.get(there, 9) - 1):
                    after[there] = edits + cost
        self.moves[at][letter] = to = self.number(after)
        return to

    def find(self, word: str) -> dict[int, int]:
        """Terms by number, and the fewest edits that lead to them."""
        if len(self.states) > self.most_states:
            self.forget()
        at, found = 1, []
        for letter in word:
            to = self.moves[at].get(letter)
            at = self.move(at, letter) if to is None else to
            if not at:
                break
            found += self.stems[at]
        return dict(sorted([*found, *self.ends[at]], key=lambda hit: -hit[1]))


def is_quoted(words: list[bytes], place: int) -> bool:
    """Whether the words around a place speak more for a quotation than for abuse."""
    before = [w.decode(errors="replace") for w in words[max(0, place - WINDOW):place + 1]]
    after = [w.decode(errors="replace") for w in words[place:place + WINDOW + 1]]
    marked = any(w[0] in MARKS for w in before) and any(w.rstrip(".,;:!?)")[-1:] in tuple(MARKS) for w in after)
    near = {w.lower().strip(AROUND) for w in before[:-1] + after[1:]}
    return 2 * marked + bool(near & REPORTING) - bool(near & ADDRESSING) > 0


class Reader:
    """Finds the terms of whole texts; words met before are remembered."""

    def __init__(self, terms: list[str]):
        self.size, lexicon = len(terms), Lexicon(terms)
        self.terms = Memo(lambda word: lexicon.find(bare(word)))

    def features(self, text: bytes) -> dict[int, float]:
        """How often a text holds each term, on a scale that flattens; misspelled terms also count by themselves."""
        self.terms.trim()
        words = text.split()
        found = {w: terms for w in set(words) if (terms := self.terms[w])}
        times: Counter[int] = Counter()
        for place, word in enumerate(words if found else ()):
            if word in found:
                weight = QUOTED if is_quoted(words, place) else 1.0
                for term, edits in found[word].items():
                    times[term] += weight * (MISSPELLED if edits else 1.0)
                    times[self.size + term] += weight * bool(edits)
        return {term: float(np.log2(1 + n)) for term, n in times.items() if n}


class ToxicityModel(NamedTuple):
    terms: list[str]
    weights: np.ndarray
    start: float


def telling_terms(labelled: DataFrame) -> list[str]:
    """The terms that tell toxic texts best, none next to a more telling one it shares its beginning with."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = Memo(possible_terms), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                terms.trim()
                counts[toxic.as_py()].update(set().union(*map(terms.__getitem__, set(text.as_py().split()))))
        held = list(counts[0].keys() | counts[1].keys())
        for start in range(0, len(held), 100_000):
            part = held[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)],
                                             ["term", "clean", "toxic"])

    texts = dict(labelled.groupBy("toxic").count().collect())
    others, abusive = texts.get(0, 0) + 1, texts.get(1, 0) + 1
    clean, toxic = F.col("clean"), F.col("toxic")
    more = lambda n, of: n * F.log(F.greatest(n, F.lit(0.5)) * (others + abusive) / ((clean + toxic) * of))
    best = (labelled.mapInArrow(count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("ratio", F.log((toxic + 0.5) * others / ((clean + 0.5) * abusive)))
            .withColumn("telling", more(toxic, abusive) + more(clean, others))
            .filter((F.col("ratio") >= np.log(OFTENER)) & (F.col("telling") >= TELLING))
            .orderBy(F.desc("telling"), F.desc(F.length(F.rtrim("term", F.lit("*")))), F.endswith("term", F.lit("*")), "term")
            .limit(20 * TERMS).collect())
    kept: dict[str, float] = {}
    for row in best:
        stem = row["term"].rstrip("*")
        related = [ratio for term, ratio in kept.items()
                   if term.rstrip("*").startswith(stem) or term.endswith("*") and stem.startswith(term[:-1])]
        if len(kept) < TERMS and row["ratio"] > max(related, default=-9.0) + 0.5:
            kept[row["term"]] = row["ratio"]
    return list(kept)


def fit(rows: list[tuple[dict[int, float], int]], size: int, without: tuple[int, int], penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and start of the logistic regression by Newton's method; ``without`` counts clean and toxic texts without terms."""
    x = np.zeros((len(rows) + 2, size + 1))
    x[:, size] = 1
    for i, (features, _) in enumerate(rows):
        x[i, list(features)] = list(features.values())
    y = np.array([toxic for _, toxic in rows] + [0, 1], float)
    times = np.append(np.ones(len(rows)), np.array(without, float) + 0.5)
    weights, ridge = np.zeros(size + 1), np.append(np.full(size, penalty), 1e-6)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (y - chance)) - ridge * weights
        bend = (x * (times * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights[:size], float(weights[size])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 rows: int = 20_000) -> ToxicityModel:
    """Learn from the texts of about ``rows`` labels."""
    labels = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).filter("toxic in (0, 1)")
    scale = 1 << 30
    share = min(scale, rows * scale // max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("key"), F.lit(scale)) < share)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    labelled = stored(texts.join(F.broadcast(chosen), "key").select("text", "toxic").distinct())
    terms = telling_terms(labelled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(terms)
        for batch in batches:
            held = [list(reader.features(t.as_py()).items()) for t in batch["text"]]
            kind = pa.list_(pa.struct([("term", pa.int32()), ("times", pa.float64())]))
            yield pa.RecordBatch.from_arrays([pa.array(held, kind), batch["toxic"]], ["held", "toxic"])

    found = labelled.mapInArrow(read, "held array<struct<term: int, times: double>>, toxic int")
    grouped = found.groupBy("held", "toxic").count().collect()
    without = [sum(r["count"] for r in grouped if not r["held"] and r["toxic"] == t) for t in (0, 1)]
    samples = [(dict(r["held"]), r["toxic"]) for r in grouped if r["held"] for _ in range(r["count"])]
    weights, start = fit(samples, 2 * len(terms), tuple(without))
    return ToxicityModel(terms, weights, start)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each text is toxic, from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.terms)
        for texts in batches:
            sums = [sum(model.weights[term] * n for term, n in reader.features(t.as_py()).items()) for t in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.start, -500, 500))))

    return score.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))
