"""Corpus operators against brute force on small rows. All texts, secrets and vectors are made up for the tests."""

import hashlib
import os
import random
import re
import string
import sys
import time
import weakref
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from triplake.llm import grades, neighbours, packing, passages, similar
from triplake.llm.fertility import gauge, judge, measures
from triplake.llm.mixing import mix_sources, source_targets
from triplake.llm.packing import encoded_words, pack_documents
from triplake.llm.passages import without_repeats
from triplake.llm.secret_scan import best_entropy, redacted, secret_spans, spelled
from triplake.llm.shards import Shard, even_tree, shard_of, with_slots
from triplake.llm.similar import similar_documents
from triplake.llm.token_counts import counter, token_count
from triplake.llm.queries import vocabulary
from triplake.llm.words import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    """Ordinary texts, near and exact copies, repeated phrases, odd characters, empty and null texts."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 160))) for _ in range(60)]
    near = []
    for text in plain[:20]:
        parts = text.split()
        parts[draw.randrange(len(parts))] = "changed"
        near.append("\n".join(parts))
    shared = " ".join(draw.choices(words, k=30))
    quoting = [f"{a} {shared} {b}" for a, b in zip(plain[20:30], plain[30:40])]
    odd = [None, "", " \n\t", "one", "one two", "loop " * 70, "É é\x85 x", "x" * 3000, "<|endoftext|> a"]
    return plain + near + plain[:5] + quoting + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "en", len(t or ""), "kept") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, key string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_token_counts_equal_the_library(spark, docs, empty):
    path = vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), counter(open(path, encoding="utf-8").read())
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_count(F.col("text"), path).alias("n")).collect()}
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())}
    assert got == expected
    draw = random.Random(3)
    for _ in range(500):
        text = "".join(draw.choice("ab 's\t\n\x0b\x1c\x85\xa0 é½٣漢😀") for _ in range(draw.randint(0, 30)))
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert empty.select(token_count(F.col("text"), path)).count() == 0


def test_packing_is_a_round_trip_without_padding(docs, empty):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, end_id=2, capacity=256, window=2048).collect()
    for i, text in enumerate(texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(p.doc_tokens == len(ids) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    assert pack_documents(empty, path, end_id=2).count() == 0


def test_targets_are_shared_again_beyond_the_cap():
    assert source_targets([100, 1000, 0], [1, 1, 1], 1.0, 2.0) == [200.0, 900.0, 0.0]


def test_mix_meets_its_targets(spark, docs, empty):
    weigh = lambda sources: [1 + i for i in range(len(sources))]
    many = spark.range(3000).selectExpr("id as doc_id", "concat('s', id % 4) as source", "repeat('w ', int(id % 97)) as text")
    mix = lambda d: {r.doc_id: r for r in mix_sources(d, word_count(F.col("text")), weigh, share=1.3).collect()}
    rows = mix(many)
    assert rows == mix(many.repartition(5)) and len(rows) == 3000
    taken, target = Counter(), {}
    for i, r in rows.items():
        taken[i % 4] += r.copies * r.size
        target[i % 4] = r.target
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert len(mix(docs)) == docs.count() and mix(empty) == {}


def test_rules_measure_whole_texts(docs, empty):
    judged = lambda d: judge(d.withColumn("measures", measures(F.col("text"), vocabulary("piece_bpe_32k.model"))))
    rows = {r.doc_id: r for r in judged(docs).collect()}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        m = rows[i].measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (rows[i].kept and rows[i].base_failed)
    assert judged(empty).count() == 0


@pytest.mark.parametrize("lang", ["en", "xx"])
def test_rules_reject_poor_texts_however_many(spark, sf001, lang):
    """Three of four texts have symbols put behind every word, made up for the test."""
    plain = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang = 'en' and text not rlike '[#*$%&|<>]'")
    poor = F.col("doc_id") % 4 > 0
    text = F.when(poor, F.regexp_replace("text", r"(\S+)", "$1###")).otherwise(F.col("text"))
    docs = plain.select(poor.alias("poor"), F.lit(lang).alias("lang"),
                        measures(text, vocabulary("piece_bpe_32k.model")).alias("measures"))
    kept = {r.poor: r.share for r in judge(docs).filter("not base_failed").groupBy("poor")
            .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[False] > 0.98 and kept[True] < 0.1


def test_entropy_of_windows_equals_a_count_of_each(spark):
    draw = random.Random(3)
    alphabet = string.ascii_letters + string.digits
    runs = ["".join(draw.choices(alphabet[:draw.randint(1, 62)], k=draw.randint(20, 90))) for _ in range(60)]

    def entropy(window):
        return -sum(n / 20 * np.log2(n / 20) for n in Counter(window).values())

    got = spark.createDataFrame([(r,) for r in runs], "run string").select(
        "run", best_entropy(F.col("run"), alphabet).alias("bits")).collect()
    assert len(got) == 60
    for row in got:
        assert row.bits == pytest.approx(max(entropy(row.run[i:i + 20]) for i in range(len(row.run) - 19)), abs=1e-9)


def test_long_and_many_random_runs_take_seconds(spark):
    """An embedded image and a list of keys, both made up; work that grew with the square would take hours."""
    draw = random.Random(4)
    made_up = lambda length: "".join(draw.choices(string.ascii_letters + string.digits, k=length))
    rows = [(0, made_up(200_000)), (1, " ".join(made_up(24) for _ in range(5_000)))]
    start = time.monotonic()
    sizes = {r.id: r.n for r in spark.createDataFrame(rows, "id int, text string").select(
        "id", F.size(secret_spans(F.col("text"))).alias("n")).collect()}
    assert sizes[0] == 1 and sizes[1] > 4_500
    assert time.monotonic() - start < 60


def test_secrets_are_found_and_masked(spark):
    key = "kR7zQ2mX9vT4bN8cL1pW6yH3"  # made up
    rows = [(f"é token = abcdefg1 then AKIA{'Q1' * 8}", "assign:2:18,access:24:44"), (f"see {key} here", "random_base64:4:28"),
            ("token: abc", ""), ("example0123456789abcdefXYZ and plainwordswithoutanysecrets", ""), ("", ""), (None, ""),
            ("f0" * 12, "hex:0:24")]
    df = spark.createDataFrame(rows, "text string, expected string").withColumn("spans", secret_spans(F.col("text")))
    for r in df.select("expected", spelled(F.col("spans")).alias("got")).collect():
        assert r.got == r.expected
    masked = [r[0] for r in df.select(redacted(F.col("text"), F.col("spans"))).collect()]
    assert masked[0] == "é [SECRET] then [SECRET]" and masked[1] == "see [SECRET] here" and masked[5] is None


def test_random_keys_of_small_alphabets_are_found(spark):
    """All keys are drawn at random for the test."""
    draw = random.Random(11)
    upper, digits = string.ascii_uppercase, string.digits
    alphabets = {"base32": upper + "234567", "alphanumeric": upper + upper.lower() + digits,
                 "base64": upper + upper.lower() + digits + "+/"}
    rows = [(f"{name} {size}", f"see {''.join(draw.choices(letters, k=size))} here")
            for name, letters in alphabets.items() for size in (20, 24, 32) for _ in range(300)]
    names = ["getElementsByClassNameNS2", "org/onlinepubs/Basedefs/V1_chap04", "INTERNATIONALIZATIONS", "x16TransformWithStateInfo"]
    df = spark.createDataFrame([*rows, *(("names", n) for n in names)], "kind string, text string")
    found = df.groupBy("kind").agg(F.avg((F.size(secret_spans(F.col("text"))) > 0).cast("int")).alias("share")).collect()
    shares = {r.kind: r.share for r in found}
    assert shares.pop("names") == 0 and min(shares.values()) > 0.93, shares


def test_grades_hold_out_of_sample(spark):
    draw = random.Random(5)
    signs = (["vile", "awful"], ["dull", "thin"], ["fine", "clear"])

    def text(grade):
        words = draw.choices([f"w{i}" for i in range(300)], k=60)
        return " ".join(words + draw.sample(signs[grade], 1))

    rows = [(i, text(i % 3), i % 3) for i in range(1500)]
    df = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, grade int")
    model = grades.fit_grades(df.filter("doc_id < 1000"), levels=3)
    assert (np.diff(model.thresholds) > 0).all()
    held = df.filter("doc_id >= 1000").select("grade", grades.graded(F.col("text"), model, 2).alias("g")).collect()
    assert np.mean([round(r.g.expected_grade) == r.grade for r in held]) > 0.95
    nothing = grades.fit_grades(df.limit(0), levels=3)
    assert df.select(grades.graded(F.col("text"), nothing, 1)).count() == 1501


def test_neighbours_recall_and_ties(spark):
    draws = np.random.default_rng(1)
    vectors = draws.normal(size=(600, 12)).round(3)
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    got = neighbours.nearest(df, df.filter("vec_id % 50 = 0"), 5, shard_rows=250).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -2
        best = np.lexsort((np.arange(600), -scores))[:5].tolist()
        found = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        assert len(found) == 5
        hits += len(set(best) & set(found))
        if q == 0:
            assert found == best == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 60
    assert neighbours.nearest(df.limit(0), df, 5).count() == 0


def test_a_shard_is_sent_once_to_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 8)
    monkeypatch.setattr(neighbours, "TOGETHER", 3)
    vectors = np.random.default_rng(7).normal(size=(120, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(df, df, 3, shard_rows=60).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T - 3 * np.eye(120)
    assert got == {(q, place + 1): i for q in range(120) for place, i in enumerate(np.argsort(-scores[q])[:3].tolist())}


def test_neighbours_that_tie_in_single_precision(spark):
    """Multiples by powers of two have exactly the same direction, so the smallest ids are nearest."""
    draws = np.random.default_rng(4)
    rows = [(i, (np.array([1.0, 2.0, 3.0]) * 2.0 ** i).tolist()) for i in range(40)]
    rows += [(100 + i, v.tolist()) for i, v in enumerate(draws.normal(size=(60, 3)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.filter("vec_id = 39"), 5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 3, 4]


def groups_by_brute_force(rows: list[str | None]) -> dict[int, tuple[int, int]]:
    """(set size, smallest reachable row) of each row, from all pairs."""
    sets = []
    for text in rows:
        words = WORD.findall((text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if (both := len(sets[a] & sets[b])) and 100 * both >= 75 * len(sets[a] | sets[b])]
    group, before = list(range(len(sets))), None
    while group != before:
        before = list(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_documents_equal_brute_force(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component) for r in similar_documents(docs).collect()}
    assert got == groups_by_brute_force(texts())
    assert similar_documents(empty).count() == 0


def test_words_that_trade_letters_are_other_shingles(spark):
    frame = spark.createDataFrame([(1, "ab cd x y z"), (2, "db ca x y z"), (3, "12 34 x y z 42 31 x y z")], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component) for r in similar_documents(frame).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (6, 3)}


def test_barely_similar_sets_are_tied():
    """Pairs of 70 shingles that share exactly 60: no sketch may rule them out."""
    rng, rows = np.random.default_rng(3), []
    for meeting in range(100):
        drawn = rng.integers(0, 1 << 64, 80, dtype=np.uint64)
        for node, part in enumerate((drawn[:70], drawn[10:])):
            rows.append({"meeting": meeting, "low": 0, "high": 0, "block": 0, "group": 2 * meeting + node,
                         "node": 2 * meeting + node, "size": 70, "sketch": similar.bit_sketch(part).tolist(),
                         "hashes": np.sort(part).view(np.int64).tolist()})
    found = pa.Table.from_batches(similar.ties(pa.Table.from_pylist(rows).to_batches()))
    assert found["a"].to_pylist() == [2 * meeting for meeting in range(100)]


@pytest.mark.parametrize("block, weight", [(1024, 1 << 20), (4, 3000)])
def test_groups_of_edited_copies_equal_brute_force(spark, monkeypatch, block, weight):
    """Copies with so many edits that about half of the pairs are similar, in few and in many blocks."""
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(similar, "WEIGHT", weight)
    draw = random.Random(8)
    rows = []
    for base, copies, edits in [(120, 60, 4), (60, 40, 2), (8, 30, 1), (7, 20, 1), (6, 10, 1), (400, 20, 12)]:
        words = [f"w{draw.randrange(900)}" for _ in range(base)]
        for _ in range(copies):
            own = list(words)
            for _ in range(draw.randint(0, edits)):
                own[draw.choice([0, -1, draw.randrange(base)])] = f"x{draw.randrange(9)}"
            rows.append(" ".join(own))
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component) for r in similar_documents(frame).collect()}
    expected = groups_by_brute_force(rows)
    assert got == expected
    assert 6 < len({group for _, group in expected.values()}) < len(rows) / 2


def test_shards_grow_into_the_new_one_only(spark, docs):
    keys = spark.range(4000).withColumn("shard", shard_of(F.col("id"), even_tree(8)))
    moved = keys.withColumn("grown", shard_of(F.col("id"), even_tree(9))).filter("shard <> grown").collect()
    assert moved and {r.grown for r in moved} == {8}
    slots = {}
    for r in with_slots(keys, "shard", "id", blocks=7).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    weighted = [Shard(0, "a", "a1", 3.0), Shard(1, "b", "b1", 1.0), Shard(2, "b", "b1", 0.0)]
    shares = Counter(r[0] for r in keys.select(shard_of(F.col("id"), weighted)).collect())
    assert set(shares) == {0, 1} and 2.6 < shares[0] / shares[1] < 3.4


@pytest.mark.parametrize("shard, share", [(passages.SHARD, passages.SHARE), (40, 300)])
def test_repeated_passages_equal_brute_force(docs, empty, monkeypatch, shard, share):
    monkeypatch.setattr(passages, "SHARD", shard)
    monkeypatch.setattr(passages, "SHARE", share)
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone |= set(range(start, start + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect()}
    assert got == expected and hashlib.sha256(got[0][2].encode()).hexdigest()
    assert without_repeats(empty).count() == 0


def test_only_stretches_that_may_recur_move(spark, docs, monkeypatch):
    expected = sorted(without_repeats(docs).collect())
    sent, keep = [], passages.marked_stretches
    monkeypatch.setattr(passages, "SMALL", 0)
    monkeypatch.setattr(passages, "marked_stretches", lambda bits: sent.append(bits) or keep(bits))
    assert sorted(without_repeats(docs).collect()) == expected
    anchors = [0, 5, -1, -(1 << 63), (1 << 63) - 1, 123456789012345]
    bits = passages.marked(spark.createDataFrame([(a,) for a in anchors], "anchor long"))
    places = {a % passages.MARKED for a in anchors}
    assert {int(i) for i in np.flatnonzero(np.unpackbits(bits, bitorder="little"))} == places
    batch = pa.RecordBatch.from_pydict({"key": [1], "text_hash": [1], "text": [" ".join(map(str, range(200))).encode()]})
    every = next(passages.stretches(iter([batch])))["anchor"].to_pylist()
    bits = passages.marked(spark.createDataFrame([(every[3],)], "anchor long"))
    assert len(every) > 9 and next(keep(bits)(iter([batch])))["anchor"].to_pylist() == [every[3]]
    assert len(sent) == 1 and sent[0].any()


@pytest.mark.parametrize("key", [None, 7])
def test_repeated_passages_of_texts_under_one_key(spark, key):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = words("p", 30)
    long, short = f"{words('a', 90)} {passage}", f"{passage} {words('b', 5)}"
    docs = spark.createDataFrame([(key, long), (key, short), (key, short), (9, f"{words('c', 3)} {passage}")], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.kept) for r in without_repeats(docs).collect())
    assert got == [(33, 30, words("c", 3)), (35, 0, short), (35, 0, short), (120, 30, words("a", 90))]


def test_ranges_are_broadcast_by_their_size(spark, monkeypatch):
    texts = spark.createDataFrame([(1, 5, b"a b")], "key long, text_hash long, text binary")
    ranges = spark.createDataFrame([(1, 5, list(range(4000)))], "key long, text_hash long, ranges array<int>")
    hinted = lambda: "broadcast" in passages.beside(texts, ranges, "left")._jdf.queryExecution().optimizedPlan().toString()
    assert hinted()
    monkeypatch.setattr(passages, "BROADCAST", 10_000, raising=False)
    assert not hinted() and passages.beside(texts, ranges, "inner").count() == 1


def test_one_row_of_each_group_of_copies_stays(spark):
    draw = random.Random(2)
    first, second, third = (" ".join(draw.choices([f"w{i}" for i in range(400)], k=90)) for _ in range(3))
    rows = [(1, first), (1, first), (1, f"{first} more"), (None, first), (None, second), (None, second), (None, f"{second} more"),
            (1, third), (4, third), (5, ""), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.without_copies(spark, docs, "").collect()
    assert len(kept) == 5
    assert [sum(r.text.startswith(t) for r in kept) for t in (first, second, third)] == [1, 1, 1]
    assert {r.doc_id for r in kept if r.text.startswith((first, third))} == {1}


def test_pipeline_stages_take_odd_documents(spark, odd, scratch):
    names = ("col", "_id", "_row", "_spans", "row", "place", "measures", "kept", "base_failed", "copies", "id")
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({name: F.lit(name) for name in names})
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.count() > 0, name
        if number < 4:
            assert docs.columns == columns
            assert docs.select(*names).distinct().collect() == [names]


def test_packing_keeps_no_more_words_than_told():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        words = encoded_words(file.read(), 3)
    first = [words[word] for word in (b"one", b"two", b"three", b"four")]
    words.trim()
    assert len(words) == 0 and [words[word] for word in (b"one", b"two", b"three", b"four")] == first


def test_packed_pieces_are_freed():
    ids = np.arange(1000, dtype="<u4").tobytes()
    held = sys.getrefcount(ids)
    rows = packing.piece_rows([(5, 7, packing.Piece(1, 0, memoryview(ids), 1000))], pa.int64(), list("abcdefg"))
    assert rows.to_pylist() == [dict(zip("abcdefg", (1, 0, 1000, ids, 1000, 5, 7)))]
    del rows
    assert sys.getrefcount(ids) == held


def test_a_worker_remembers_its_latest_step_only():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    kept = weakref.ref(gauge(model))
    assert gauge(model) is kept()
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoded_words(file.read(), 3)
    assert kept() is None


def test_simple_words_are_merged_directly_to_the_same_tokens(monkeypatch):
    path = vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    whole, made = Tokenizer.from_file(path), random.Random(3)
    words = ["".join(made.choices("aZéÉßÿ×µΣİi'’s.,<|>_`9́\xa0-", k=made.randint(1, 6))) for _ in range(5000)]
    words += ["Été", "naïve,", "don't", "dogs'", "<|endoftext|>", "a<|endoftext|>", "GROẞE", "end..."]
    encoded_words.cache_clear()
    ids = encoded_words(content, 10_000)
    assert [ids[w.encode()] for w in words] == [
        np.array(whole.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    calls = []

    class Watched:
        model = whole.model

        def encode(self, word, **options):
            calls.append(word)
            return whole.encode(word, **options)

    monkeypatch.setattr(packing, "Tokenizer", SimpleNamespace(from_str=lambda _: Watched()))
    encoded_words.cache_clear()
    ids = encoded_words(content, 10_000)
    assert all(ids[w.encode()] for w in ("Été", "naïve,", "end...", "don't"))
    assert calls == ["don't"]
    encoded_words.cache_clear()
