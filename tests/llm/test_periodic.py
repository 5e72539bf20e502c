import random

import numpy as np
from pyspark.sql import functions as F

from triplake.llm.periodic import periodic_runs, runs


def every_period(words, least_words, least_times):
    """All runs, found by comparing the words with themselves at each distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(least_words, least_times * p):
                found.setdefault((start, i + p - start), p)
            i += i == start
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 70))]
        a, p = rng.randrange(len(words)), rng.randint(1, 8)
        for i in range(a + p, min(len(words), a + p * rng.randint(2, 9))):
            words[i] = words[i - p]
        for least_words, least_times in ((2, 2), (6, 3), (24, 3)):
            got = runs(np.array(words), least_words, least_times).tolist()
            assert [tuple(r) for r in got] == every_period(words, least_words, least_times), words


def test_texts_are_cut_to_one_period_of_each_run(spark):
    plain = "one two three four five"
    texts = [None, "", " \n\t ", plain, "a " * 23, "a " * 24, f"{plain} " + "x y\n" * 12 + "x end", f"{plain} " + "x y\n" * 12 + "x end",
             "\u00a0 \u00a0 " * 12, "ä b c " * 200_000]
    rows = (spark.createDataFrame(list(enumerate(texts)), "id int, text string")
            .select("id", periodic_runs(F.col("text")).alias("f")).select("id", "f.*").orderBy("id").collect())
    assert [r["n_words"] for r in rows] == [0, 0, 0, 5, 23, 24, 31, 31, 24, 600_000]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [
        [], [], [], [], [], [(0, 24, 1)], [(5, 25, 2)], [(5, 25, 2)], [(0, 24, 1)], [(0, 600_000, 3)]]
    assert [r["kept"] for r in rows] == ["", "", "", plain, " ".join("a" * 23), "a", f"{plain} x y end", f"{plain} x y end", "\u00a0", "ä b c"]


def test_a_table_without_rows_has_no_runs(spark):
    empty = spark.createDataFrame([], "text string").select(periodic_runs(F.col("text")).alias("f"))
    assert empty.collect() == []
