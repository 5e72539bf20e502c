"""Removes passages that appeared before: every word in a run of 20 words that also starts earlier.

Earlier means in a document with a smaller key, or in the same document further ahead. All runs of all
documents are judged on the input, word by word.

* The smallest hash among the 8-word phrases inside a run is its anchor. Equal runs have equal anchors,
  and neighbouring runs mostly share theirs, so about one phrase in seven is an anchor. Only text whose
  anchor recurs somewhere can hold a repeated run.
* A stretch of neighbouring runs that share an anchor mostly recurs as a whole: where all stretches of an
  anchor are alike, one is a recurring passage. Where they differ, the runs inside are counted, and each
  that recurs is a passage. Passages are taken from their first places.
* Passages are dealt to shards by their anchor, and each shard compiles them to an Aho-Corasick automaton
  over words. A document's text goes only to the shards of its own recurring anchors, so the work grows
  with the text and not with texts times shards. A shard with much text is compiled in several tasks,
  which share the text among them.
* What an automaton finds later than a passage's first place is a repeat.

Places are kept as ranges per document, a few numbers each.

Null and empty texts have no words. Rows that share a key count as one document given several times:
equal ones don't repeat each other, and where their texts differ, the place with fewer words ahead is the
earlier one. Ranges are kept for each text of a key. A text shorter than a run never loses a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import mixed, window_hashes, word_hashes

RUN, PHRASE = 20, 8
ID = "key", "text_hash"  # what ranges belong to; the key alone tells which document is earlier
SMALL = 500_000  # anchors or shards that may be broadcast, a few numbers each
BROADCAST = 50_000_000  # bytes of ranges that may be broadcast
SHARD = 5_000  # passages an automaton holds; it looks for a word among all their first words, so small ones are quicker
MARKED = 1 << 27  # bits that say which anchors may recur, 16 MB, sent to every task
SHARE = 2_000_000  # runs of text that one task looks through with an automaton


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last start of each stretch of neighbouring runs that share one."""
    phrases, inside = window_hashes(words, PHRASE), RUN - PHRASE + 1
    if len(phrases) < inside:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    at, width = np.arange(len(phrases)), 1  # where the leftmost smallest phrase of each run is
    while width < inside:
        by = min(width, inside - width)
        left, right = at[:-by], at[by:]
        at = np.where(phrases[right] < phrases[left], right, left)
        width += by
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return phrases[at[first]].view(np.int64), first.astype(np.int32), last.astype(np.int32)


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            found = []
            for text in part["text"]:
                words = word_hashes(text.as_py())
                anchor, first, last = anchors(words)
                every = window_hashes(words, RUN)  # the outer two runs cover a stretch
                content = (mixed(every[first]) + every[last]).view(np.int64) if len(first) else anchor
                found.append((anchor, first, last, content))
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(row)) for c in ID), *columns],
                                             [*ID, "anchor", "first", "last", "content"])


def marked(anchors: DataFrame) -> np.ndarray:
    """``MARKED`` bits, set where the last bits of one of the anchors point."""
    at = F.pmod("anchor", F.lit(MARKED)) + 1
    bits = np.zeros(MARKED // 8, np.uint8)
    found = anchors.groupBy(F.bitmap_bucket_number(at)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)))
    for bucket, part in found.collect():
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def marked_stretches(bits: np.ndarray):
    """Stretches whose anchor is marked: all that recur and few others, so that the rest needn't move."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stretches(batches):
            at = batch["anchor"].to_numpy() & (MARKED - 1)
            yield batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return keep


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs that start within a document's ranges."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            rows, starts, hashes = [], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for text, ranges in zip(part["text"], part["ranges"]):
                every, open_ = window_hashes(word_hashes(text.as_py()), RUN), spread(ranges)
                rows.append(len(open_))
                starts.append(open_)
                hashes.append(every[open_])
            row = pa.array(np.repeat(np.arange(len(rows)), rows))
            yield pa.RecordBatch.from_arrays(
                [*(part[c].take(row) for c in ID), pa.array(np.concatenate(starts)),
                 pa.array(np.concatenate(hashes).view(np.int64))], [*ID, "start", "run"])


def spread(ranges: pa.ListScalar) -> np.ndarray:
    """All numbers within ranges given as first, last, first, last..."""
    ends = np.array(ranges.as_py() or [], np.int32).reshape(-1, 2)
    sizes = ends[:, 1] - ends[:, 0] + 1
    return (np.repeat(ends[:, 0] - np.concatenate([[0], sizes.cumsum()[:-1]])[:len(sizes)], sizes)
            + np.arange(sizes.sum())).astype(np.int32)


def segments(starts: np.ndarray, shards: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(shard, first, last) of each stretch of neighbouring run starts that belong to one shard."""
    if len(starts):
        own = shards[starts]
        new = np.flatnonzero((np.diff(starts) != 1) | (np.diff(own) != 0)) + 1
        for first, last in zip(np.append(0, new), np.append(new, len(starts)) - 1):
            yield int(own[first]), int(starts[first]), int(starts[last])


def texts_for(count: int):
    """Deals passages (from their first places) and the text to look through to ``count`` shards."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part, rows, at = batch.slice(start, 128), [], []
                for i, (text, *ranges) in enumerate(zip(*(part[c] for c in ("text", "ranges", "alike", "runs")))):
                    content = text.as_py()
                    anchor, first, last = anchors(word_hashes(content))
                    shards, words = np.repeat(anchor % count, last - first + 1), content.split()
                    opened, alike, runs_ = (spread(r) for r in ranges)
                    whole = np.isin(first, alike)
                    pieces = [(False, RUN + int(l - f), int(s), int(f), int(l))
                              for s, f, l in zip(anchor[whole] % count, first[whole], last[whole])]
                    pieces += [(False, RUN, *piece) for piece in segments(runs_, shards)]
                    pieces += [(True, 0, *piece) for piece in segments(opened, shards)]
                    rows += [(shard, is_text, width, begin, b" ".join(words[begin:end + RUN]))
                             for is_text, width, shard, begin, end in pieces]
                    at += [i] * len(pieces)
                columns = zip(*rows) if rows else [()] * 5
                types = pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(pa.array(at, pa.int32())) for c in ID), *(pa.array(c, t) for c, t in zip(columns, types))],
                    [*ID, "shard", "is_text", "width", "start", "words"])

    return deal


class Passages:
    """An Aho-Corasick automaton over words that knows a place of each passage."""

    def __init__(self):
        self.numbers, self.places, self.ready = {}, [], False
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)

    def add(self, key, start: int, words: list[bytes], width: int) -> None:
        """Add all passages of ``width`` words. Of equal ones the last added counts; the leftmost comes last."""
        ids = tuple([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
        for i in range(len(ids) - width, -1, -1):
            self.automaton.add_word(ids[i:i + width], len(self.places))
            self.places.append(((key is not None, key, start + i), width))

    def repeats(self, key, start: int, words: list[bytes]) -> list[tuple[int, int]]:
        """First and last word of each passage found later than its known place."""
        if not self.places:
            return []
        if not self.ready:
            self.automaton.make_automaton()
            self.ready = True
        number, found = self.numbers.get, []
        for end, i in self.automaton.iter(tuple([number(w, 0) for w in words])):
            place, width = self.places[i]
            first = start + end - width + 1
            if place < (key is not None, key, first):
                found.append((first, start + end))
        return found


def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated words. Rows come by automaton, its passages first, from the last place to the first."""
    current, passages = None, Passages()
    for batch in batches:
        at, firsts, lasts = [], [], []
        names = "key", "shard", "share", "is_text", "width", "start", "words"
        for i, (key, shard, share, is_text, width, start, words) in enumerate(zip(*(batch[c].to_pylist() for c in names))):
            if (shard, share) != current:
                current, passages = (shard, share), Passages()
            if not is_text:
                passages.add(key, start, words.split(b" "), width)
                continue
            for first, last in sorted(passages.repeats(key, start, words.split(b" "))):
                if at and at[-1] == i and first <= lasts[-1] + 1:
                    lasts[-1] = max(last, lasts[-1])
                else:
                    at.append(i)
                    firsts.append(first)
                    lasts.append(last)
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(pa.array(at, pa.int32())) for c in ID), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())],
            [*ID, "first", "last"])


def merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges (first, last), sorted by their first numbers, with touching ones as one."""
    first, last = ranges[:, 0], np.maximum.accumulate(ranges[:, 1])
    new = np.concatenate([[True], first[1:] > last[:-1] + 1])
    return np.column_stack([first[new], last[np.append(new[1:], True)]])


def joined_ranges(rows: DataFrame) -> DataFrame:
    """One row per text: its ranges (first, last) in order, touching ones as one, as a flat array."""

    @F.arrow_udf("array<int>")
    def join(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in columns:
            out = []
            for one in lists:
                ends = np.unique(one.values.to_numpy())  # first << 32 | last
                out.append(merged(np.column_stack([ends >> 32, ends & 0xFFFFFFFF])).ravel().astype(np.int32))
            yield pa.array(out, pa.list_(pa.int32()))

    packed = F.collect_list(F.shiftleft(F.col("first").cast("long"), 32) + F.col("last"))
    return rows.groupBy(*ID).agg(packed.alias("ranges")).select(*ID, join("ranges").alias("ranges"))


def beside(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join stored ranges to texts, without moving the texts while the ranges are small."""
    numbers = sum(F.coalesce(F.greatest(F.size(c), F.lit(0)), F.lit(0)) for c in ranges.columns if c not in ID)
    size = ranges.agg(F.sum(4 * numbers + 64)).first()[0] or 0
    small = F.broadcast(ranges) if size <= BROADCAST else ranges
    return joined(texts, small, how)


def joined(texts: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Join on the key, which may be null, and the text's hash."""
    others = others.withColumnsRenamed({c: f"_{c}" for c in ID})
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_text_hash"))
    return texts.join(others, same, how).drop("_key", "_text_hash")


def passages(texts: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Recurring stretches (anchor, first, last), and ranges of each text: ``ranges`` that hold them, and
    the first places of passages, as whole stretches (``alike``) and as runs (``runs``)."""
    columns = f"key {kind}, text_hash long, anchor long, first int, last int, content long"
    found = texts.mapInArrow(stretches, columns)
    marks = stored(
        found.groupBy("anchor").agg(F.min(F.struct("key", "first", "last", "text_hash")).alias("place"), F.count("*").alias("times"),
                                    (F.min("content") == F.max("content")).alias("alike"))
        .filter("times > 1").drop("times"))
    known = marks.select("anchor", "alike")
    if known.count() <= SMALL:
        known = F.broadcast(known)
    else:
        found = texts.mapInArrow(marked_stretches(marked(known)), columns)
    recurring = stored(found.drop("content").join(known, "anchor"))
    first_runs = (beside(texts, stored(joined_ranges(recurring.filter("not alike"))), "inner")
                  .mapInArrow(runs, f"key {kind}, text_hash long, start int, run long")
                  .groupBy("run").agg(F.min(F.struct("key", "start", "text_hash")).alias("place"), F.count("*").alias("times"))
                  .filter("times > 1")
                  .select("place.key", "place.text_hash", *(F.col("place.start").alias(c) for c in ("first", "last"))))
    places = joined_ranges(recurring)
    for name, rows in (("alike", marks.filter("alike").select("place.*")), ("runs", first_runs)):
        places = joined(places, joined_ranges(rows).withColumnRenamed("ranges", name), "left")
    return recurring, stored(places)


def repeated(texts: DataFrame, kind: str) -> DataFrame:
    """Ranges (first, last) of each text's words that the shards' automata find later than a passage's first place."""
    recurring, places = passages(texts, kind)
    length = lambda ranges: F.coalesce(  # of first, last, first, last...
        F.aggregate(ranges, F.lit(0), lambda total, end: end - total) + F.size(ranges) / 2, F.lit(0))
    shards = 1 + int(places.agg(F.sum(length("alike") / 4 + length("runs"))).first()[0] or 0) // SHARD
    loads = (recurring.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
             .agg(F.ceil(F.sum(F.col("last") - F.col("first") + 1) / SHARE).cast("int").alias("shares")))
    dealt = (beside(texts, places, "inner")
             .mapInArrow(texts_for(shards), f"key {kind}, text_hash long, shard long, is_text boolean, width int, start int, words binary")
             .join(F.broadcast(loads) if shards <= SMALL else loads, "shard"))
    own = F.pmod(F.xxhash64(*ID, "start"), "shares").cast("int")
    share = F.when(F.col("is_text"), F.array(own)).otherwise(F.sequence(F.lit(0), F.col("shares") - 1))
    return (dealt.withColumn("share", F.explode(share)).repartition("shard", "share")
            .sortWithinPartitions("shard", "share", "is_text", F.desc("key"), F.desc("start"))
            .mapInArrow(located, f"key {kind}, text_hash long, first int, last int"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, n_words, n_removed and the kept words, joined by single spaces."""
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    kind = texts.schema["key"].dataType.simpleString()
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part, rows = batch.slice(start, 512), []
                for content, ranges in zip(part["text"], part["ranges"]):
                    words = content.as_py().split()
                    kept, at = [], 0
                    ends = ranges.as_py() or []
                    for first, last in zip(ends[::2], ends[1::2]):
                        kept += words[at:first]
                        at = last + 1
                    kept += words[at:]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string())))],
                    [key, "n_words", "n_removed", "kept"])

    return beside(texts, stored(joined_ranges(repeated(texts, kind))), "left").mapInArrow(
        remove, f"`{key}` {kind}, n_words long, n_removed long, kept string")
