"""Deals documents to storage shards through a weighted hash tree of regions, racks and shards.

At each level every child draws -ln(u) / weight, with u hashed from the document key and the child's
name; the smallest draw wins. A child's draw depends on nothing but the key, its name and its weight,
so changing one shard's weight moves documents only into or out of the branches whose weights change,
in proportion to the change. A new shard in a region of its own takes documents only into itself.

Shards follow from the key alone: equal keys, null included, share a shard. Other columns don't matter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Equal shards, two to a rack and two racks to a region."""
    return [Shard(i, f"region{i // 4}", f"rack{i % 4 // 2}") for i in range(shards)]


def lowest_draw(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """What the child with the smallest weighted draw leads to."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = []
    for number, (name, (weight, _)) in enumerate(sorted(children.items())):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
        u = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.ln(u) / F.lit(float(weight))).alias("draw"), F.lit(number).alias("child")))
    won = F.array_min(F.array(*draws))["child"]
    return F.element_at(F.array(*[leaf for _, (_, leaf) in sorted(children.items())]), won + 1)


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The number of the shard a key belongs to. Shards without weight take nothing."""
    tree: dict[str, dict[str, dict[str, tuple[float, Column]]]] = {}
    for s in shards:
        if s.weight > 0:
            name = f"{s.region}/{s.rack}/{s.number}"
            tree.setdefault(s.region, {}).setdefault(f"{s.region}/{s.rack}", {})[name] = (s.weight, F.lit(s.number))
    weight = lambda children: sum(w for w, _ in children.values())
    regions = {}
    for region, racks in tree.items():
        below = {rack: (weight(leaves), lowest_draw(key, leaves)) for rack, leaves in racks.items()}
        regions[region] = (weight(below), lowest_draw(key, below))
    return lowest_draw(key, regions)


def with_slots(rows: DataFrame, shard: str, key: str, blocks: int = 1024) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    Rows are numbered within hashed blocks of a shard and moved up by the sizes of the blocks before,
    so that no task has to order a whole shard.
    """
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block")
    before = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.select(F.col(shard).alias("_shard"), block).groupBy("_shard", "_block").count()
              .select("_shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_shard", "_block").orderBy(key)
    numbered = (rows.withColumns({"_shard": F.col(shard), "_block": block})
                .withColumn("_row", F.row_number().over(within)))
    return (numbered.join(starts, ["_shard", "_block"])
            .withColumn("slot", F.col("_start") + F.col("_row") - 1)
            .drop("_shard", "_block", "_row", "_start"))
