"""Ranked lexical search: the documents that share the most telling terms with each query.

A term is a longest run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased. A
document's score sums, over the query's terms, how rare the term is times how much of the document it is.
All sums are whole numbers, so results don't depend on the order of adding.

1. Tasks read the documents once and keep, per block of documents, which hold a query's term and how often.
   Numbers of documents and terms come from these blocks.
2. In each block, a term's documents form its impact list, those it counts most for first. The lists of a
   query are read side by side. Each document met is looked up in all of them at once, which gives its score
   and its places there. A list's best position is the one up to which all places have been seen, by reading or
   by lookup. What lies behind it bounds the score of every document not yet met. Reading stops once that bound
   is strictly below the k-th best score, so that equal scores are still told apart by key.
3. The best of each block are merged.

Queries are gathered in rounds of about ``ROUND_BYTES`` of text, each with its own pass over the documents,
so that terms fit into every task however many queries there are.

Null and empty texts have no terms: as documents they aren't found, as queries they find nothing. Documents of
a null key are found and come last among equal scores. Repeated documents each take a place; equal queries
(same key and text) are one, and queries that only share their key are ranked apart. Other columns aren't read.
Whole texts count, however long; a task holds one batch of texts and the block's numbers.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from .storage import stored

ROUND_BYTES = 8 << 20
BLOCK_ENTRIES = 2_000_000
READ_FIRST = 64
PARTS = 64  # tasks that merge the best of a query's blocks before one does
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BLOCK = ("n_docs long, n_terms long, terms array<int>, holders array<long>, docs binary, times binary,"
         " sizes array<long>, keys array<{}>")


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERMS).split()


def packed(n_docs: int, n_terms: int, found: array, times: array, widths: list, sizes: list, keys: pa.Array) -> dict:
    """A block's columns; documents are numbered, and listed term by term."""
    term, doc = np.frombuffer(found, np.int32), np.repeat(np.arange(len(sizes), dtype=np.int32), widths)
    order = np.argsort(term, kind="stable")
    held, holders = np.unique(term, return_counts=True)
    return {"n_docs": n_docs, "n_terms": n_terms, "terms": held, "holders": holders, "docs": doc[order].tobytes(),
            "times": np.frombuffer(times, np.int32)[order].tobytes(), "sizes": sizes, "keys": keys}


def blocks(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per block of documents: which of the numbered terms each holds, how often, and the document's size in terms.

    ``docs`` has the columns ``key`` and ``text`` (binary).
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, found, times, widths, sizes, keys = 0, 0, array("i"), array("i"), [], [], []
        kind = pa.null()

        def block() -> pa.RecordBatch:
            row = packed(n_docs, n_terms, found, times, widths, sizes, keys)
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.binary(),
                     pa.list_(pa.int64()), pa.list_(kind)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            kind = batch["key"].type
            for key, text in zip(batch["key"], batch["text"]):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                n_docs, n_terms = n_docs + 1, n_terms + len(terms)
                counts = Counter(map(number.get, terms))
                counts.pop(None, None)
                if counts:
                    found.extend(counts.keys())
                    times.extend(counts.values())
                    widths.append(len(counts))
                    sizes.append(len(terms))
                    keys.append(key.as_py())
                if len(found) >= BLOCK_ENTRIES:
                    yield block()
                    n_docs, n_terms, found, times, widths, sizes, keys = 0, 0, array("i"), array("i"), [], [], []
        if n_docs:
            yield block()

    return docs.mapInArrow(gather, BLOCK.format(docs.schema["key"].dataType.simpleString()))


class ImpactList:
    """The documents of a term within a block, by number and by impact."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.impacts = docs, impacts
        self.by_impact, self.falling = docs[order], np.append(impacts[order], 0)
        self.place = np.empty(len(docs), np.int64)
        self.place[order] = np.arange(len(docs))

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impact of each wanted document, 0 where the term is missing, and the places of those that hold it."""
        at = np.minimum(np.searchsorted(self.docs, wanted), len(self.docs) - 1)
        held = self.docs[at] == wanted
        return np.where(held, self.impacts[at], 0), self.place[at[held]]


def best_documents(lists: list[tuple[int, ImpactList]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores that include the ``k`` highest, given each term's weight and impact list.

    More are returned than ``k``, among them all that tie with the last.
    """
    met = np.zeros(n_docs, bool)
    seen = [np.zeros(len(impacts.docs) + 1, bool) for _, impacts in lists]  # the last entry is never seen
    best_position = [0] * len(lists)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, width = 0, READ_FIRST
    while True:
        wanted = np.unique(np.concatenate([impacts.by_impact[start:start + width] for _, impacts in lists]))
        wanted = wanted[~met[wanted]]
        met[wanted] = True
        new, bound = np.zeros(len(wanted), np.int64), 0
        for i, (weight, impacts) in enumerate(lists):
            found, places = impacts.look_up(wanted)
            new += weight * found
            seen[i][places] = True
            best_position[i] += int(np.argmin(seen[i][best_position[i]:]))
            bound += weight * int(impacts.falling[best_position[i]])
        docs, scores = np.concatenate([docs, wanted]), np.concatenate([scores, new])
        if len(docs) > k:
            kept = scores >= np.partition(scores, -k)[-k]
            docs, scores = docs[kept], scores[kept]
        if bound == 0 or len(docs) >= k and bound < scores.min():
            return docs, scores
        start, width = start + width, 2 * width


def search(block: dict, queries: list[list[tuple[int, int]]], weights: dict[int, int], n_docs: int, n_terms: int,
           k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's number, and its best documents in the block with their scores."""
    sizes = np.array(block["sizes"], np.int64)
    long = 12 * (75 + 25 * sizes * n_docs // n_terms)
    ends = np.cumsum(np.array(block["holders"], np.int64)).tolist()
    place = {term: slice(end - count, end) for term, count, end in zip(block["terms"], block["holders"], ends)}
    docs, times = np.frombuffer(block["docs"], np.int32), np.frombuffer(block["times"], np.int32).astype(np.int64)
    lists: dict[int, ImpactList] = {}

    def impact_list(term: int) -> ImpactList:
        if term not in lists:
            held, often = docs[place[term]], times[place[term]]
            lists[term] = ImpactList(held, 1_000_000_000 * often // (1000 * often + long[held]))
        return lists[term]

    for query, terms in enumerate(queries):
        held = [(weights[t] * repeats, impact_list(t)) for t, repeats in terms if t in place and weights[t]]
        if held:
            found, scores = best_documents(held, len(sizes), k)
            yield query, found[scores > 0], scores[scores > 0]


def highest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank; many tasks share the first cut."""
    for group in (("query", "part"), ("query",)):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("key"))
        found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found


def search_round(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_key``, ``rank``, ``key`` and ``score`` for queries that fit into every task."""
    number: dict[bytes, int] = {}
    asked, names = [], []
    for row in queries.collect():
        counts = Counter(terms_of(bytes(row["text"])))
        asked.append([(number.setdefault(term, len(number)), n) for term, n in counts.items()])
        names.append((len(names), row["query_key"]))
    built = stored(blocks(docs, number))
    total = built.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total["docs"] or 0, total["terms"] or 0
    holders = (built.select(F.explode(F.arrays_zip("terms", "holders")).alias("h"))
               .groupBy("h.terms").agg(F.sum("h.holders").alias("n")).collect())  # a row per term of the queries
    weights = {h["terms"]: floor(1000 * log((2 * n_docs + 2) / (2 * h["n"] + 1))) for h in holders}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                keys = block["keys"].flatten()
                for query, found, scores in search(block.to_pylist()[0], asked, weights, n_docs, n_terms, k):
                    rows = pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query, np.int32)), keys.take(pa.array(found)), pa.array(scores)],
                        ["query", "key", "score"])
                    first = pc.sort_indices(rows, sort_keys=[("score", "descending"), ("key", "ascending")])
                    yield rows.take(first[:k])  # nulls sort last

    kind = docs.schema["key"].dataType
    found = (built.select("sizes", "keys", "terms", "holders", "docs", "times")
             .mapInArrow(find, f"query int, key {kind.simpleString()}, score long"))
    best = highest(found.withColumn("part", F.spark_partition_id() % PARTS), k)
    schema = StructType().add("query", IntegerType()).add("query_key", queries.schema["query_key"].dataType)
    return (best.join(F.broadcast(docs.sparkSession.createDataFrame(names, schema)), "query")
            .select("query_key", "rank", "key", "score"))


def ranked(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest above 0 for each query: the query's key, rank, the document's key, score."""
    content = lambda name: F.coalesce(name, F.lit("")).cast("binary").alias("text")
    docs = docs.select(F.col(key).alias("key"), content(text))
    queries = queries.select(F.col(query_key).alias("query_key"), content(query_text)).distinct()
    rounds = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ROUND_BYTES
    of_round = F.pmod(F.xxhash64("query_key", "text"), F.lit(rounds))
    found = [search_round(docs, queries.filter(of_round == i), k) for i in range(rounds)]
    return reduce(DataFrame.union, found).toDF(query_key, "rank", key, "score")
