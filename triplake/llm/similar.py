"""Groups documents whose sets of word shingles have a Jaccard similarity of at least 3/4.

The join is exact; sketches only decide which pairs are worth comparing.

* A set's shingle hashes fall into parts, and the hashes of a part are XORed to one word. A shingle that
  only one of two sets holds changes one word, so the number of differing words never exceeds the
  symmetric difference, which for similar sets is at most a third of either size.
* Hence among the words of a set, in a fixed order, the first ``third + 1`` hold one that the similar
  set has too (pigeonhole). Sets publish these words and meet on equal ones. The number of parts depends
  on the size band; sets near its upper end also publish in the next band.
* Sets publish ``spare`` further words and withdraw as many of those most widely shared, so passages
  that many documents quote seldom bring them together.
* Sets that meet are compared by a parity bit sketch, whose Hamming distance is no more than the
  symmetric difference either, and only what passes is compared in full.

Sets that meet on a word are first compared with the smallest and largest of them, which joins most
copies. Sets that are still apart are tied together in blocks where their sketches are near, so n sets give
at most n - 1 ties. What ties connect is a cluster; all similar pairs left lie within one. If its sets aren't
all linked yet, they come together, each with its full set, and are compared there in blocks. So what is
shuffled grows with the sets, not with their pairs. Equal sets are one node throughout, named by a 64-bit
hash, so copies never multiply.

Null texts and texts without words have an empty set and no links. Rows that share a key are grouped by
their own texts. Ties don't arise: a group is named by its smallest key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored
from .words import forget, mixed, window_hashes, word_hashes

SHINGLE = 5
SKETCH_WORDS = 16  # 64-bit words of a bit sketch
BLOCK = 1024  # sets compared by sketch at once
WEIGHT = 1 << 20  # shingles of the sets compared in full at once, each set counting as SKETCH_WORDS ** 2 more
SMALL = 2_000_000  # node names that may be broadcast, 16 MB


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; A-Z count as lower case."""
    words = word_hashes(text.lower())
    if 0 < len(words) < SHINGLE:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    hashes = np.sort(window_hashes(words, SHINGLE))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def node_name(hashes: np.ndarray) -> np.int64:
    """A hash of the whole set."""
    return mixed(np.array([mixed(hashes).sum() + np.uint64(len(hashes))], np.uint64)).view(np.int64)[0]


def published(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """(band, words to publish, how many of them to withdraw) for each band of the set's size.

    Sets of the lowest band, up to 3 shingles, are similar only if equal. In the next one, each shingle is a part.
    """
    size = len(hashes)
    third = size // 3 + 1
    for band in {(size.bit_length() - 1) // 2, ((size * 4 // 3).bit_length() - 1) // 2} - {0}:
        part = hashes >> np.uint64(62 - 2 * band if band > 1 else 0)  # 4 parts for each set size at the band's lower end
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        words = mixed(np.bitwise_xor.reduceat(hashes, starts) + np.uint64(band))
        most = third + 4 ** band // 4
        if len(words) > most:
            words = np.partition(words, most)[:most]
        spare = max(0, len(words) - third)
        if len(words) < third:  # too few parts differ for the pigeonhole: all such sets of a band meet
            words = np.append(words, np.uint64(band))
        yield band, words, spare


def bit_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of the hashes that fall on each of the sketch's bits."""
    odd = np.bincount((hashes & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar(common: Column, size_a: Column, size_b: Column) -> Column:
    return 100 * common >= 75 * (size_a + size_b - common)


def per_text(docs: DataFrame, rows_of, schema: str) -> DataFrame:
    """``rows_of(batch of texts)`` gives columns for each batch of the documents' key and binary text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                yield rows_of(batch.slice(start, 512))

    return docs.mapInArrow(run, schema)


def members(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [shingles(t.as_py()) for t in batch.column(1)]
    return pa.RecordBatch.from_arrays([
        batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
        pa.array([node_name(s) if len(s) else None for s in sets], pa.int64())], ["key", "size", "node"])


def words_to_publish(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, rest = [np.zeros(0, np.uint64)], [np.zeros((0, 4), np.int64)]
    for text in batch.column(1):
        hashes = shingles(text.as_py())
        if len(hashes):
            name = node_name(hashes)
            for band, own, spare in published(hashes):
                words.append(own)
                rest.append(np.broadcast_to([name, len(hashes), band, spare], (len(own), 4)))
    node, size, band, spare = np.concatenate(rest).T
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(words).view(np.int64)), pa.array(node), pa.array(size.astype(np.int32)),
         pa.array(band.astype(np.int8)), pa.array(spare.astype(np.int32))], ["word", "node", "size", "band", "spare"])


def full_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [s for s in (shingles(t.as_py()) for t in batch.column(1)) if len(s)]
    return pa.RecordBatch.from_arrays([
        pa.array([node_name(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
        pa.array([bit_sketch(s) for s in sets], pa.list_(pa.int64())),
        pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "size", "sketch", "hashes"])


def meetings(words: DataFrame) -> DataFrame:
    """Published words that several sets share, without each set's most widely shared ones."""
    on_word = Window.partitionBy("word").orderBy("node")
    shared = (words.withColumn("first", F.coalesce(F.lag("node").over(on_word) != F.col("node"), F.lit(True)).cast("int"))
              .withColumn("sets", F.sum("first").over(Window.partitionBy("word")))
              .filter((F.col("first") == 1) & (F.col("sets") > 1)))
    widest = Window.partitionBy("node", "band").orderBy(F.desc("sets"), "word")
    return (shared.withColumn("place", F.row_number().over(widest)).filter(F.col("place") > F.col("spare"))
            .select("word", "node", "size"))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of distinct pairs (a, b) of nodes those that are similar: by sketch, then in full."""
    light = sets.select("node", "sketch", "size")
    side = lambda table, name: table.select(*(F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in table.columns))
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    likely = (pairs.join(side(light, "a"), "a").join(side(light, "b"), "b")
              .filter(7 * differing <= F.col("size_a") + F.col("size_b")).select("a", "b"))
    whole = sets.select("node", "hashes")
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return (likely.join(side(whole, "a"), "a").join(side(whole, "b"), "b")
            .filter(similar(common, F.size("hashes_a"), F.size("hashes_b"))).select("a", "b"))


def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that tie together what is near within each run of equal (meeting, low, high).

    Near means similar where rows hold full sets, else not ruled out by the sketch. Sets of one group count as
    tied, so n sets give at most n - 1 pairs, whatever the number of near ones.
    """
    run_of = ["meeting", "low", "high"]

    def pairs(table: pa.Table) -> pa.RecordBatch:
        block, node, size, group = (table[c].to_numpy() for c in ("block", "node", "size", "group"))
        low, high = table["low"].to_numpy(), table["high"].to_numpy()
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        full = "hashes" in table.column_names
        hashes = np.split(table["hashes"].combine_chunks().flatten().to_numpy(), np.cumsum(size)[:-1]) if full else []
        changes = [table[c].to_numpy()[1:] != table[c].to_numpy()[:-1] for c in run_of]
        new = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes), [True]]))
        found = []
        for start, end in zip(new[:-1], new[1:]):
            tied = group[start:end].copy()
            for i in range(start, end - 1):
                apart = tied[i + 1 - start:] != tied[i - start]
                if low[i] != high[i]:  # pairs within a block have a run of their own
                    apart &= block[i + 1:end] != block[i]
                others = np.flatnonzero(apart) + i + 1
                others = others[4 * np.minimum(size[others], size[i]) >= 3 * np.maximum(size[others], size[i])]
                if not len(others):
                    continue
                differing = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                near = 7 * differing <= size[others] + size[i]
                others = others[near][np.argsort(differing[near], kind="stable")]
                while len(others):
                    other, others = others[0], others[1:]
                    if full:
                        common = len(np.intersect1d(hashes[i], hashes[other], assume_unique=True))
                        if not similar(common, int(size[i]), int(size[other])):
                            continue
                    found.append(sorted((node[i], node[other])))
                    tied[tied == tied[other - start]] = tied[i - start]
                    others = others[tied[others - start] != tied[i - start]]
        a, b = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        if table.num_rows < 8 * BLOCK and table.nbytes < 16 * WEIGHT:
            continue
        last = [batch.column(c)[batch.num_rows - 1].as_py() for c in run_of]
        ongoing = np.logical_and.reduce([table[c].to_numpy() == v for c, v in zip(run_of, last)])
        done = table.num_rows - int(ongoing.sum())
        if done:
            yield pairs(table.slice(0, done))
            held = table.slice(done).to_batches()
    if held:
        yield pairs(pa.Table.from_batches(held))


def tied(rows: DataFrame, others: Column, sets: DataFrame) -> DataFrame:
    """Distinct ties (a, b) of rows (meeting, block, node, group), each of which meets the blocks ``others``."""
    runs = (rows.withColumn("other", F.explode(others)).join(sets, "node")
            .select("meeting", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "group", *sets.columns)
            .repartition("meeting", "low", "high").sortWithinPartitions("meeting", "low", "high"))
    return runs.mapInArrow(ties, "a long, b long").distinct()


def near_on_words(met: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Ties by sketch between sets that meet on a word and that ``links`` don't join to one smaller set."""
    grouped = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("group"))
    rows = (met.select(F.col("word").alias("meeting"), "node").join(grouped, "node", "left")
            .withColumn("group", F.coalesce("group", "node")))
    open_ = (rows.groupBy("meeting").agg(F.count("*").alias("sets"), F.min("group").alias("g"), F.max("group").alias("h"))
             .filter("g < h").select("meeting", F.ceil(F.col("sets") / BLOCK).cast("int").alias("blocks")))
    rows = rows.join(open_, "meeting").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    return tied(rows, F.sequence(F.lit(0), F.col("blocks") - 1), sets.drop("hashes"))


def links_in_clusters(links: DataFrame, near: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups that ``links`` leave apart in each cluster, found from the full sets.

    The largest group of a cluster is linked already, so its blocks meet only those of the other groups.
    """
    sized = sets.select("node", (F.col("size") + SKETCH_WORDS ** 2).alias("weight"))
    rows = stored(components(links.unionByName(near)).withColumnRenamed("component", "meeting")
                  .join(components(links).withColumnRenamed("component", "group"), "node", "left")
                  .withColumn("group", F.coalesce("group", "node")).join(sized, "node"))
    groups = rows.groupBy("meeting", "group").agg(F.sum("weight").alias("weight"))
    blocks = lambda weight: F.ceil(weight / WEIGHT).cast("int")
    open_ = (groups.groupBy("meeting").agg(F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("all"),
                                           F.count("*").alias("groups")).filter("groups > 1")
             .select("meeting", F.col("main.group").alias("main"), blocks(F.col("main.weight")).alias("first"),
                     blocks(F.col("all") - F.col("main.weight")).alias("rest")))
    linked, deal = F.col("group") == F.col("main"), F.xxhash64("node")
    block = F.when(linked, F.pmod(deal, "first")).otherwise(F.col("first") + F.pmod(deal, "rest")).cast("int")
    rows = rows.join(open_, "meeting").withColumn("block", block)
    others = F.sequence(F.when(linked, F.col("first")).otherwise(0), F.col("first") + F.col("rest") - 1)
    return tied(rows, others, sets)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of all linked nodes, a component being named by its smallest node.

    Neighbours are tied to the smallest one of each node, in turn the larger and the smaller ones,
    until nothing changes. Long chains shrink by half or more each time.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.filter("m < a").select("a", F.col("m").alias("b"))).filter("a > b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        state = now


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key, n_shingles and component: the smallest key that similar pairs lead to."""
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    met = stored(meetings(per_text(texts, words_to_publish, "word long, node long, size int, band byte, spare int")))
    nodes = stored(met.select("node").distinct())
    wanted = F.broadcast(nodes) if nodes.count() <= SMALL else nodes
    sets = stored(per_text(texts, full_sets, "node long, size int, sketch array<long>, hashes array<long>")
                  .join(wanted, "node", "left_semi").dropDuplicates(["node"]))

    ends = met.groupBy("word").agg(F.min(F.struct("node", "size")).alias("x"), F.max(F.struct("node", "size")).alias("y"))
    pairs = (met.join(ends, "word").select("node", "size", F.explode(F.array("x", "y")).alias("end"))
             .filter((F.col("node") != F.col("end.node"))
                     & (4 * F.least("size", "end.size") >= 3 * F.greatest("size", "end.size")))
             .select(F.least("node", "end.node").alias("a"), F.greatest("node", "end.node").alias("b")).distinct())
    links = stored(confirmed(pairs, sets))

    near = stored(near_on_words(met, links, sets))
    links = stored(links.unionByName(confirmed(near, sets)))
    grouped = components(links.unionByName(links_in_clusters(links, near, sets)))

    every = per_text(texts, members, f"key {texts.schema['key'].dataType.simpleString()}, size long, node long")
    every = stored(every.join(grouped, "node", "left")
                   .select("key", "size", F.coalesce("component", "node").alias("component")))
    names = every.filter("component is not null").groupBy("component").agg(F.min("key").alias("name"))
    return every.join(names, "component", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("name", "key").alias("component"))
