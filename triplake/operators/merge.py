"""Key-based merges for incremental loads: upsert by key and append-only-new-copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import short_key


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    """Join condition matching ``cols`` with NULL equal to NULL (still an equi-join for Spark)."""
    return [left[c].eqNullSafe(right[c]) for c in cols]


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stored`` with every key present in ``updates`` replaced by its update row.

    ``updates`` must hold one row per key. Keys compare NULL equal to NULL. The result holds each
    key once if ``stored`` did.
    """
    upd_keys = updates.select(*keys)
    kept = stored.join(upd_keys, null_safe_on(stored, upd_keys, keys), "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


COPY_CHUNK = 100_000


def missing_copies(new: DataFrame, stored: DataFrame, chunk: int = COPY_CHUNK, keys: Sequence[str] = (),
                   sources: Sequence[str] = ()) -> DataFrame:
    """Rows of ``new`` to append to ``stored`` so each distinct row then appears as many times as
    the larger of its two counts; rows compare over all columns with NULL equal to NULL.

    Both sides are stacked and counted per distinct row in one aggregation (grouping treats NULL
    as equal to NULL, so no join is needed), combined per task before the shuffle. A row needing
    more than ``chunk`` extra copies is expanded in chunks spread over tasks, so a row repeated a
    billion times is written by many tasks, not one; other rows expand where they are.

    Of ``keys``, long hashed columns, only 128 bits move. The result has the columns ``sources`` of ``new``
    in their place, from which the caller can work them out again.
    """
    cols = [c for c in new.columns if c not in (*keys, *sources)]
    short = [short_key(*keys).alias("_keys")] if keys else []
    types = dict(new.select(*sources).dtypes) if sources else {}
    both = (new.select(*cols, *short, *sources, F.lit(1).alias("_is_new"))
            .unionByName(stored.select(*cols, *short, *(F.lit(None).cast(types[c]).alias(c) for c in sources),
                                       F.lit(0).alias("_is_new"))))
    counts = both.groupBy(*cols, *(["_keys"] if keys else [])).agg(
        F.sum("_is_new").alias("_new"), F.count(F.lit(1)).alias("_all"), *(F.max(c).alias(c) for c in sources))
    cols += sources
    extra = (counts.select(*cols, (2 * F.col("_new") - F.col("_all")).alias("_extra"))
             .where(F.col("_extra") > 0))
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_extra") - 1) / chunk))
    parts = (extra.where(F.col("_extra") > chunk).withColumn("_chunk", F.explode(chunks)).repartition(*cols, "_chunk")
             .withColumn("_extra", F.least(F.lit(chunk).cast("long"), F.col("_extra") - F.col("_chunk") * chunk)))
    parts = extra.where(F.col("_extra") <= chunk).unionByName(parts.drop("_chunk"))
    expand = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_extra").cast("long")))
    return parts.withColumn("_copy", expand).select(*cols)
