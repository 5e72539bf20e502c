"""Approximate nearest neighbours by cosine: a navigable small-world graph per shard of vectors.

Vectors are dealt to shards by their content. Each shard is indexed on its own as a hierarchy of graphs,
stored in one row of flat arrays. Queries come in blocks; a shard's index is sent once to every ``TOGETHER``
blocks, and the results of all shards are merged. Scores are exact cosines in double precision.

Equal vectors tie, and smaller ids win ties, so of each distinct vector only the k + 1 smallest ids can
be among anyone's k nearest. Only these are indexed, which keeps frequent vectors from crowding a graph.

Vectors that are null, zero or hold null or non-finite components take no part, neither do null ids.
Rows repeated under one id count once as a candidate. A table without usable vectors gives no rows.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD = 4096  # vectors of a shard, by default
BLOCK = 1024  # queries of a block
TOGETHER = 32  # blocks that look up a shard in one task
LINKS = 12  # a node's neighbours on upper levels; twice as many on the lowest
WIDTH = 64  # nodes kept while searching


class Graph:
    """Nodes 0 to n - 1 of unit vectors; ``links[level]`` has a row of neighbours, padded with -1, for each."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.levels, self.links, self.entry = vectors, levels, links, entry
        self.seen = np.zeros(len(vectors), np.int64)
        self.search_no = 0

    def search(self, query: np.ndarray, start: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """The nearest nodes found on a level, best first, as (similarity, node)."""
        self.search_no += 1
        seen, links, vectors, now = self.seen, self.links[level], self.vectors, self.search_no
        seen[start] = now
        best = sorted(zip((vectors[start] @ query).tolist(), start))[-width:]
        ahead = [(-s, node) for s, node in best]
        ahead.sort()
        while ahead:
            away, node = heappop(ahead)
            if len(best) == width and -away < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[seen[near] != now]
            seen[near] = now
            for s, other in zip((vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < width:
                    heappush(best, (s, other))
                elif s > best[0][0]:
                    heapreplace(best, (s, other))
                else:
                    continue
                heappush(ahead, (-s, other))
        return sorted(best, reverse=True)

    def spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` neighbours, those first that are closer to the node than to one chosen before."""
        nodes = [node for _, node in near]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        closest, chosen, rest = np.full(len(nodes), -2.0), [], []
        for i, (s, node) in enumerate(near):
            if len(chosen) == most:
                break
            if s >= closest[i]:
                chosen.append(node)
                np.maximum(closest, between[i], out=closest)
            else:
                rest.append(node)
        return chosen + rest[:most - len(chosen)]

    def insert(self, node: int) -> None:
        query, start, top = self.vectors[node], [self.entry], self.levels[self.entry]
        for level in range(top, -1, -1):
            if level > self.levels[node]:
                start = [self.search(query, start, level, 1)[0][1]]
                continue
            near = self.search(query, start, level, WIDTH)
            links = self.links[level]
            for other in (chosen := self.spread(near, LINKS)):
                row = links[other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                    continue
                nodes = np.append(row, node)
                order = np.argsort(-(sims := self.vectors[nodes] @ self.vectors[other]), kind="stable")
                kept = self.spread(list(zip(sims[order].tolist(), nodes[order].tolist())), len(row))
                row[:] = kept
            links[node, :len(chosen)] = chosen
            start = [other for _, other in near]
        if self.levels[node] > top:
            self.entry = node

    def nearest(self, query: np.ndarray, width: int) -> list[int]:
        start = [self.entry]
        for level in range(self.levels[self.entry], 0, -1):
            start = [self.search(query, start, level, 1)[0][1]]
        return [node for _, node in self.search(query, start, 0, width)]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Directions in single precision, for finding candidates only."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row in double precision; equal rows give equal results."""
    lengths = np.sqrt((queries * queries).sum(axis=1)) * np.sqrt((vectors * vectors).sum(axis=1))
    return (queries * vectors).sum(axis=1) / lengths


def build(vectors: np.ndarray) -> Graph:
    draws = np.random.default_rng(len(vectors)).random(len(vectors))
    levels = (-np.log(1 - draws) / np.log(LINKS)).astype(np.int64)
    links = [np.full((len(vectors), LINKS if level else 2 * LINKS), -1, np.int32) for level in range(levels.max() + 1)]
    graph = Graph(unit(vectors), levels, links, 0)
    for node in range(1, len(vectors)):
        graph.insert(node)
    return graph


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    return F.coalesce((size > 0) & (size < float("inf")), F.lit(False))


def matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix in double precision."""
    flat = rows.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(rows), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
            shard_rows: int = SHARD) -> DataFrame:
    """Index all vectors and look up the queries. Larger shards make fewer searches, each a little longer."""
    shards = max(1, -(-vectors.count() // shard_rows))
    return search(index_vectors(vectors, k, shards, key, vector), queries, k, shards, key, vector)


def index_vectors(vectors: DataFrame, k: int, shards: int, key: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """One row per shard: its ids, vectors and graph as flat arrays. All usable vectors have one length."""
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & usable(F.col("vector"))))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = (rows.withColumn("place", F.row_number().over(copies)).filter(F.col("place") <= k + 1)
            .select("id", "vector", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard")))

    def index(shard: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        every = matrix(members["vector"])
        distinct, node = np.unique(every, axis=0, return_inverse=True)
        graph = build(distinct)
        return pa.table({
            "shard": pa.array([shard[0].as_py()], pa.int32()), "ids": [members["id"].to_numpy().tobytes()],
            "nodes": [node.astype(np.int32).tobytes()], "vectors": [distinct.tobytes()],
            "levels": [graph.levels.tobytes()], "links": [[level.tobytes() for level in graph.links]],
            "entry": pa.array([graph.entry], pa.int32())})

    return rows.groupBy("shard").applyInArrow(index, "shard int, ids binary, nodes binary, vectors binary,"
                                              " levels binary, links array<binary>, entry int")


def search(index: DataFrame, queries: DataFrame, k: int, shards: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest of each query but itself: query_id, rank from 1, vec_id and score."""
    wanted = (queries.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
              .filter(F.col("id").isNotNull() & usable(F.col("vector"))))
    blocks = max(1, -(-wanted.count() // BLOCK))

    def pack(block: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.table({"query_ids": [rows["id"].to_numpy().tobytes()],
                         "query_vectors": [matrix(rows["vector"]).tobytes()]})

    parts = -(-blocks // TOGETHER)
    packed = (wanted.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .applyInArrow(pack, "query_ids binary, query_vectors binary")
              .withColumn("part", F.pmod(F.xxhash64("query_ids"), F.lit(parts)))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def look_up(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        for row in shard.to_pylist():
            ids, nodes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["nodes"], np.int32)
            levels = np.frombuffer(row["levels"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(levels), -1)
            links = [np.frombuffer(level, np.int32).reshape(len(levels), -1) for level in row["links"]]
            graph = Graph(unit(vectors), levels, links, row["entry"])
            by_node = np.argsort(nodes, kind="stable")
            starts = np.searchsorted(nodes[by_node], np.arange(len(levels) + 1))
            for block_ids, block_vectors in zip(asked["query_ids"], asked["query_vectors"]):
                query_ids = np.frombuffer(block_ids.as_py(), np.int64)
                query_vectors = np.frombuffer(block_vectors.as_py()).reshape(len(query_ids), -1)
                for query_id, query, direction in zip(query_ids, query_vectors, unit(query_vectors)):
                    near = np.array(graph.nearest(direction, WIDTH))
                    scores = cosines(np.broadcast_to(query, (len(near), len(query))), vectors[near])
                    best = sorted((-s, i) for s, n in zip(scores.tolist(), near)
                                  for i in ids[by_node[starts[n]:starts[n + 1]]].tolist() if i != query_id)[:k]
                    found += [(int(query_id), i, -s) for s, i in best]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = (copies.groupBy("shard", "part").cogroup(packed.groupBy("shard", "part"))
             .applyInArrow(look_up, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
