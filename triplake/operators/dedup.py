"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Survivor order of a trip key group: the largest total amount, then the most passengers.
TRIP_PREFERENCE = ("total_amount", "passenger_count")


def dedup(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` tuple; NULL key values group together.

    Without ``prefer`` any row of a group survives (``dropDuplicates``). With ``prefer``, the survivor
    is the row with the largest ``prefer`` values, compared in order with NULL below every value, and
    the remaining columns break ties, so the result is the same for every partitioning and rerun.
    The survivor is kept whole: all its columns come from one input row.

    Plan: a partial aggregate per input partition, one shuffle on the key, a final aggregate. A hot
    key costs one group's rows in the map-side combine, never the whole group in one task.
    """
    keys = list(keys)
    if prefer is None:
        return df.dropDuplicates(keys)
    prefer = list(prefer)
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*prefer, *rest)).alias("_best")
    out = df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in prefer + rest])
    return out.select(*df.columns)

