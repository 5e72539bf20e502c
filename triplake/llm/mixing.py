"""Mixes document sources to target token counts by cube-method balanced sampling.

A source's target over its size is the number of times each of its documents is expected in the mix:
the whole part is taken outright, the rest is a fractional inclusion probability. The cube method
settles these probabilities. It moves three open documents at a time along the direction that changes
neither the tokens nor the number of documents expected, until one of them reaches 0 or 1. Documents
of a source settle in blocks, each of which leaves a dozen open; those settle together, and the last
dozen of a source land on the choice closest to its expected tokens. Blocks are dealt by document key and random
draws come from the block, so any partitioning of the same rows gives the same mix.

Rows that share a key, null included, are one document of their summed size, under their smallest
source. Null and empty texts have size 0; a source of size 0 has target 0. An empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 8192  # documents settled together
HELD = 10  # documents of all sizes that a flight leaves for the landing
EDGE = 1e-9  # a probability this close to 0 or 1 is settled


def source_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` times the summed sizes by weight, no target above ``most`` times its size.

    What a capped source leaves is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    free, budget = {i for i, size in enumerate(sizes) if size}, share * sum(sizes)
    while free:
        total = sum(weights[i] for i in free)
        capped = {i for i in free if budget * weights[i] / total > most * sizes[i]}
        if not capped:
            for i in free:
                targets[i] = budget * weights[i] / total
            break
        for i in capped:
            targets[i] = most * sizes[i]
            budget -= targets[i]
        free -= capped
    return targets


def fly(sizes: np.ndarray, chances: np.ndarray, draws: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Settle all but a dozen chances, keeping the expected tokens and documents; also who is open."""
    chance, size = chances.tolist(), sizes.tolist()
    order = np.argsort(-sizes, kind="stable")
    held = np.linspace(0, len(order) - 1, min(HELD, len(order))).astype(int)
    pool: list[int] = []
    for i in np.delete(order, held).tolist():
        pool.append(i)
        if len(pool) < 3:
            continue
        a, b, c = (size[k] for k in pool)
        step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        ahead = min((1 - chance[k]) / s if s > 0 else chance[k] / -s for k, s in zip(pool, step) if s)
        back = min(chance[k] / s if s > 0 else (1 - chance[k]) / -s for k, s in zip(pool, step) if s)
        by = ahead if draws.random() * (ahead + back) < back else -back
        for k, s in zip(pool, step):
            chance[k] += by * s
        pool = [k for k in pool if EDGE < chance[k] < 1 - EDGE]
    return np.array(chance), np.array([*pool, *order[held]], int)


def land(sizes: np.ndarray, chances: np.ndarray, left: np.ndarray) -> None:
    """Settle the last open chances by the choice nearest in tokens, then in documents."""
    picks = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    tokens = np.abs(picks @ sizes[left] - sizes[left] @ chances[left])
    many = np.abs(picks.sum(axis=1) - chances[left].sum())
    chances[left] = picks[np.lexsort((many, tokens.round(6)))[0]]


def settled(groups, last: bool, schema: str) -> DataFrame:
    """Apply the flight, and at the last level the landing, to each group of open documents."""

    def settle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("deal", "ascending"), ("size", "ascending")])
        sizes, chances = (rows[c].to_numpy().astype(float) for c in ("size", "chance"))
        seed = [abs(part.as_py()) for part in key]
        chances, left = fly(sizes, chances, np.random.default_rng(seed))
        if last:
            land(sizes, chances, left)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances))

    return groups.applyInArrow(settle, schema)


def mix_sources(docs: DataFrame, size: Column, weigh: Callable[[list[str | None]], list[float]], share: float = 1.0,
                most: float = 2.0, key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per document: key, size, source_size, target (its source's) and copies to take.

    ``weigh`` gives the weights of the sources, which come sorted by code point with null last. The
    mix holds ``share`` times the input's tokens. One row per source goes through the driver.
    """
    units = (docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"))
             .groupBy("key").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    totals = sorted(units.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                    key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([r[1] for r in totals], weigh([r[0] for r in totals]), share, most)
    sources = docs.sparkSession.createDataFrame(
        [(r[0], i, r[1], t, t / r[1] if r[1] else 0.0, -(-r[2] // BLOCK))
         for i, (r, t) in enumerate(zip(totals, targets))],
        "source string, stratum int, source_size long, target double, rate double, blocks long")
    units = (units.join(F.broadcast(sources), units["source"].eqNullSafe(sources["source"]))
             .withColumn("deal", F.xxhash64("key"))
             .select("key", "size", "source_size", "target", "stratum", F.floor("rate").cast("long").alias("whole"),
                     (F.col("rate") - F.floor("rate")).alias("chance"), "deal",
                     F.pmod("deal", "blocks").alias("block")))
    open_ = (F.col("chance") > EDGE) & (F.col("chance") < 1 - EDGE)
    schema = units.schema
    flown = settled(units.groupBy("stratum", "block"), False, schema)
    landed = settled(flown.filter(open_).groupBy("stratum"), True, schema)
    return (flown.filter(~open_).unionByName(landed)
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    (F.col("whole") + F.round("chance").cast("long")).alias("copies")))
