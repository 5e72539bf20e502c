"""The stored pipeline: refine raw trips, repair a drifted month, load the star.

Each stage reads only tables an earlier stage stored and writes through the lake, so stages can run
as separate jobs in any process of the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import year_month
from ..model import DROPOFF_YM, FACT_PARTITIONS, STREET_HAIL, Fleet
from ..operators.conform import conform
from ..operators.dedup import TRIP_PREFERENCE, dedup
from ..operators.hired import hired_trips
from ..operators.merge import missing_copies
from ..operators.star import (Star, described_times, dim_vendor, facts, harmonise, is_held,
                              key_counts, located, with_trip_keys)
from ..sources.lake import REFINED, TOGETHER, TRUSTED, Lake
from .concurrent import run_all

FACT_MODES = ("append", "overwrite", "new_only")
FACT_PLACE = [field.name for field in FACT_PARTITIONS]


def refined_rows(raw: DataFrame, fleet: Fleet, prefer: Sequence[str] | None = TRIP_PREFERENCE) -> DataFrame:
    """The five refined columns of ``raw``, one row per (vendor code, pickup, dropoff).

    NULL vendor codes form one group. No row is dropped for NULL measures, odd dates or amounts.
    The survivor of a key is the row with the largest amount, then most passengers (``prefer``), so
    reruns give the same rows; ``prefer=None`` keeps an arbitrary row.
    """
    return dedup(raw.select(*fleet.refined_columns), fleet.key, prefer)


def refine(lake: Lake, fleet: Fleet, raw: DataFrame | None = None,
           prefer: Sequence[str] | None = TRIP_PREFERENCE) -> None:
    """Rebuild the refined table of ``fleet`` from all raw rows (or ``raw``), replacing it."""
    raw = lake.raw(fleet) if raw is None else raw
    lake.overwrite(REFINED, fleet.raw_table, refined_rows(raw, fleet, prefer))


def refine_hired(lake: Lake, fleet: Fleet, rows: DataFrame) -> None:
    """Rebuild the refined table of a for-hire fleet from all its rows."""
    trips = hired_trips(rows, fleet)
    lake.declare(REFINED, fleet.raw_table, trips.schema)
    lake.overwrite(REFINED, fleet.raw_table, trips)


def repaired_rows(staging: DataFrame, fleet: Fleet, target, strict: bool = True,
                  prefer: Sequence[str] | None = TRIP_PREFERENCE) -> DataFrame:
    """A drifted file's refined columns cast to ``target`` types, deduplicated within the file."""
    return dedup(conform(staging, target, strict=strict), fleet.key, prefer)


def repair(lake: Lake, fleet: Fleet, staging: DataFrame, strict: bool = True,
           prefer: Sequence[str] | None = TRIP_PREFERENCE) -> DataFrame:
    """Backfill a type-drifted file into the refined table of ``fleet`` and return the added rows.

    Target types are read from the stored refined table at run time. Rows already stored are not
    consulted, so a key stored there may appear twice; a later ``refine`` drops the repaired rows.
    """
    target = lake.refined(fleet).schema
    rows = repaired_rows(staging, fleet, target, strict, prefer)
    lake.append(REFINED, fleet.raw_table, rows)
    return rows


def harmonised(lake: Lake, fleets: Sequence[Fleet] = STREET_HAIL) -> DataFrame:
    """Stored refined trips of the street-hail fleets under common names."""
    return harmonise([(lake.refined(f), f) for f in fleets])


def load_star(lake: Lake, fact_mode: str = "append", fleets: Sequence[Fleet] = STREET_HAIL) -> None:
    """Rebuild both dimensions from refined trips and load their facts.

    ``fact_mode``: ``append`` adds one fact per refined trip, so a second load doubles every total;
    ``overwrite`` replaces the facts, so reruns and restarts after a failed load converge to one
    clean load; ``new_only`` appends only the copies of each five-column fact row beyond those
    already stored (NULL equal to NULL), so a rerun on unchanged input adds nothing.
    """
    if fact_mode not in FACT_MODES:
        raise ValueError(f"fact_mode must be one of {FACT_MODES}")
    trips = harmonised(lake, fleets)

    def load_facts() -> None:
        if fact_mode == "append":
            lake.append(TRUSTED, "fact_trip", *facts_to_store(trips))
        elif fact_mode == "overwrite":
            lake.overwrite(TRUSTED, "fact_trip", *facts_to_store(trips))
        else:
            months = [r[0] for r in trips.select(year_month("dropoff_datetime")).distinct().collect()]
            stored = lake.table(TRUSTED, "fact_trip").where(F.col(DROPOFF_YM.name).isin(months))
            # Keys tell an amount of -0.0 from 0.0, which are equal where amounts are compared.
            exact = located(trips).withColumn("exact_amount", F.col("total_amount"))
            sources = ["pickup_datetime", "dropoff_datetime", "exact_amount"]
            added = missing_copies(facts(exact, *FACT_PLACE, *sources), stored, keys=["trip_time_id", "fact_id"], sources=sources)
            lake.append(TRUSTED, "fact_trip", added.withColumn("total_amount", F.col("exact_amount")).drop("exact_amount"),
                        lambda rows: with_trip_keys(rows.sortWithinPartitions(*FACT_PLACE)))

    # The three tables are written by independent jobs, side by side.
    run_all([lambda: lake.overwrite(TRUSTED, "dim_vendor", dim_vendor(trips)),
             lambda: lake.overwrite(TRUSTED, "dim_trip_time", *times_to_store(trips)),
             load_facts])


def facts_to_store(trips: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Trips with the columns their facts are stored by, and what makes them facts once they lie together.

    Keys are long and hardly compress, so they are worked out only after the trips have moved.
    """
    narrow = located(trips).select("vendor_code", "vendor_name", "pickup_datetime", "dropoff_datetime",
                                   "total_amount", "passenger_count", *FACT_PLACE)
    return narrow, lambda rows: facts(rows.sortWithinPartitions(*FACT_PLACE).withColumn("car_type", F.col("fleet")), *FACT_PLACE)


def times_to_store(trips: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Times of all trips with the month they are stored by, and what makes them the dimension once they lie together.

    Trips of a dropoff day move to one task, which drops repeated times, so they move only once.
    """
    times = trips.select("pickup_datetime", "dropoff_datetime", year_month("dropoff_datetime").alias(DROPOFF_YM.name),
                         F.to_date("dropoff_datetime").alias(TOGETHER))

    def finish(rows: DataFrame) -> DataFrame:
        # In order, times take less space.
        ordered = rows.distinct().sortWithinPartitions(DROPOFF_YM.name, "dropoff_datetime", "pickup_datetime")
        return described_times(ordered, DROPOFF_YM.name)

    return times, finish


SMALL_DIMENSION = 10_000


def sent_if_small(dimension: DataFrame) -> DataFrame:
    """The dimension, to be broadcast in joins unless it has more than ``SMALL_DIMENSION`` rows."""
    return F.broadcast(dimension) if dimension.count() <= SMALL_DIMENSION else dimension


def stored_star(lake: Lake) -> Star:
    """The star tables as stored in the lake.

    A small vendor dimension is sent to the facts, so that no fact moves by vendor.
    """
    return Star(fact=lake.star_table("fact_trip"), dim_vendor=sent_if_small(lake.table(TRUSTED, "dim_vendor")),
                dim_trip_time=lake.star_table("dim_trip_time"),
                stored_facts=lake.table(TRUSTED, "fact_trip"), stored_times=lake.table(TRUSTED, "dim_trip_time"))


def star_integrity(lake: Lake, fleets: Sequence[Fleet] = STREET_HAIL) -> DataFrame:
    """One row checking a loaded star against refined trips.

    ``refined_rows``, ``fact_rows``, facts with a NULL vendor key, facts whose non-NULL vendor key
    or whose trip-time key has no dimension row, and NULL fact keys. Orphans are found with
    left-anti joins on the keys; the single-row counts are stacked and pivoted into one row.
    """
    star = stored_star(lake)
    fact = star.fact
    one = F.lit(1)

    def metric(name: str, df: DataFrame, counted=None) -> DataFrame:
        value = F.count(one) if counted is None else F.count_if(counted)
        return df.agg(value.cast("bigint").alias("n")).select(F.lit(name).alias("metric"), "n")

    parts = [metric("refined_rows", lake.refined(f)) for f in fleets] + [
        metric("fact_rows", fact),
        metric("null_vendor_facts", fact, F.col("vendor_id").isNull()),
        metric("orphan_vendor_facts", fact.where(F.col("vendor_id").isNotNull())
               .join(star.dim_vendor.select("vendor_id"), "vendor_id", "left_anti")),
        key_counts(fact, star.dim_trip_time, "trip_time_id").where(~is_held())
        .agg(F.sum("facts").alias("n")).select(F.lit("orphan_time_facts").alias("metric"), "n"),
        metric("null_fact_ids", fact, F.col("fact_id").isNull()),
    ]
    names = ["refined_rows", "fact_rows", "null_vendor_facts", "orphan_vendor_facts", "orphan_time_facts",
             "null_fact_ids"]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(*[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("n"))), F.lit(0)).cast("bigint").alias(m)
                         for m in names])
