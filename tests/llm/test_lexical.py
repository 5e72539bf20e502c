import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triplake.llm import lexical
from triplake.llm.queries import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def every_score(docs, queries, k=20):
    """Ranks each query's documents by scoring all of them."""
    counts = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in set(queries):
        scores = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        rows += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_benchmark_items_find_what_scoring_every_document_finds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    got = search_documents(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == every_score([tuple(d) for d in docs], [tuple(i) for i in items])


def test_ties_nulls_copies_and_many_rounds(spark, monkeypatch):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma7", "É", "é", "it's", "--", "x_y"] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(400)]
    docs += [(i, "alpha beta copy") for i in range(400, 900)] + [(3, "alpha"), (3, "alpha"), (None, "alpha beta copy"), (901, None), (902, ""), (903, "rare " * 3000)]
    queries = [(1, "alpha beta"), (1, "alpha beta"), (1, "gamma7 w1 w1"), (2, "É w3-w4"), (3, None), (4, ""), (5, "nothing here"), (None, "rare copy")]
    monkeypatch.setattr(lexical, "ROUND_BYTES", 20)
    monkeypatch.setattr(lexical, "BLOCK_ENTRIES", 300)
    monkeypatch.setattr(lexical, "READ_FIRST", 2)
    tables = (spark.createDataFrame(docs, "doc_id long, text string").withColumns({"key": F.lit(0), "rank": F.lit(1)}).repartition(3),
              spark.createDataFrame(queries, "item_id int, text string").withColumn("query", F.lit("")))
    got = lexical.ranked(*tables).collect()
    assert sorted(map(tuple, got), key=repr) == every_score(docs, queries)


@pytest.mark.parametrize("empty", ["docs", "queries"])
def test_empty_tables_find_nothing(spark, empty):
    rows = {"docs": [(1, "alpha")], "queries": [(1, "alpha")], empty: []}
    docs = spark.createDataFrame(rows["docs"], "doc_id long, text string")
    queries = spark.createDataFrame(rows["queries"], "item_id long, text string")
    assert lexical.ranked(docs, queries).collect() == []
