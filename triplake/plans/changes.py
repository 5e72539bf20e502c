"""Keeping refined tables and the star current by applying each delivered month as a set of changes.

A month's files are compared with the refined trips of the pickup months they touch. What is new or
different is the month's change set; it is stored first and then carried through every table:

1. vendors and trip times that the dimensions lack are added,
2. facts of changed trips are replaced, in the fleets and dropoff months that hold them,
3. the trips themselves are replaced in refined, in the pickup months that hold them.

Refined comes last, as it decides what counts as a change: a run that stops midway finds the same change
set again, and every step gives the same rows when it is repeated. Months are written beside the old
ones and switched in the catalog, so readers never meet a half-written month.

The work of a month grows with the months its rows touch, not with the lake. In these months only short keys
of stored facts move between tasks: facts and trips that stay as they are get written where they were read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions import short_key, year_month
from ..model import DROPOFF_YM, FLEETS, STREET_HAIL, Fleet
from ..operators.conform import conform
from ..operators.dedup import TRIP_PREFERENCE, dedup
from ..operators.merge import null_safe_on
from ..operators.star import dim_vendor, facts, harmonise, located
from ..sources.folder import SOURCE_FILE, SourceFolder, parse_source_file
from ..sources.lake import REFINED, TRUSTED, Lake, placed
from .concurrent import run_all
from .pipeline import FACT_PLACE, facts_to_store, times_to_store
from .upsert import MONTH_PARTITION

MEASURES = ("passenger_count", "total_amount")
FEW = 1_000_000  # keys of replaced rows that may be broadcast, some 50 MB


def register(lake: Lake, fleets: tuple[Fleet, ...] = STREET_HAIL) -> None:
    """Create the lake's tables, if missing, with refined trips partitioned by pickup month."""
    for fleet in fleets:
        lake.register_partitioned(REFINED, fleet.raw_table, fleet.refined_schema, (MONTH_PARTITION,))
    lake.register(fleets)


class ChangeSet(NamedTuple):
    """A fleet's new and corrected trips, as stored, and the pickup and dropoff months they lie in."""

    fleet: Fleet
    rows: DataFrame
    months: list[Row]

    def partitions(self, *columns: str) -> list[Row]:
        return sorted({Row(**{c: row[c] for c in columns}) for row in self.months})


def either(column: str, values: Iterable[int]) -> Column:
    return F.col(column).isin(sorted(set(values)))


def kept_aside(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """The same rows, stored beside the lake's tables and read from there."""
    path = f"{lake.root}/changes/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return lake.spark.read.schema(rows.schema).parquet(path)


def trip_changes(lake: Lake, fleet: Fleet, rows: DataFrame) -> ChangeSet:
    """Trips of ``rows`` that refined lacks or holds with other measures, stored as the lake's next change set.

    Of several rows of a trip, the one with the largest amount, then the most passengers, counts.
    ``is_new`` tells new trips from corrected ones.
    """
    month = year_month(fleet.pickup).alias(MONTH_PARTITION)
    trips = dedup(rows.select(*fleet.refined_columns), fleet.key, TRIP_PREFERENCE).select("*", month)
    stored = lake.refined(fleet).where(either(MONTH_PARTITION, (row[0] for row in rows.select(month).distinct().collect())))
    stored = stored.select(*(F.col(c).alias(f"old_{c}") for c in (*fleet.key, *MEASURES)), F.lit(True).alias("held"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in fleet.key))
    equal = reduce(and_, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in MEASURES))
    changed = (trips.join(stored, same, "left").where(F.col("held").isNull() | ~equal)
               .select(*trips.columns, F.col("held").isNull().alias("is_new")))
    changed = kept_aside(lake, fleet.name, changed)
    dropoff = year_month(fleet.dropoff).alias(DROPOFF_YM.name)
    months = changed.select(F.lit(fleet.car_type).alias("fleet"), MONTH_PARTITION, dropoff).distinct().collect()
    return ChangeSet(fleet, changed, months)


def add_missing(lake: Lake, table: str, rows: DataFrame, keys: list[str], stored: DataFrame,
                finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append the dimension rows whose ``keys`` are not stored yet; ``finish`` completes them once they have moved."""
    known = stored.select(*keys)
    lake.append(TRUSTED, table, rows.join(known, null_safe_on(rows, known, keys), "left_anti"), finish)


def without(stored: DataFrame, gone: DataFrame, same: Column | list[Column], by: Iterable[str]) -> DataFrame:
    """Stored rows that have no match in ``gone``. While few are gone, the others stay in the tasks that read them."""
    if gone.count() <= FEW:
        return stored.join(F.broadcast(gone), same, "left_anti")
    return placed(stored.join(gone, same, "left_anti"), list(by))


def apply_to_star(lake: Lake, changes: list[ChangeSet]) -> None:
    """Carry the fleets' change sets to both dimensions and the facts."""
    trips = harmonise([(c.rows, c.fleet) for c in changes])
    parts = [row for c in changes for row in c.partitions("fleet", DROPOFF_YM.name)]

    def load_times() -> None:
        added = harmonise([(c.rows.where("is_new"), c.fleet) for c in changes])
        stored = lake.table(TRUSTED, "dim_trip_time").where(either(DROPOFF_YM.name, (row[1] for row in parts)))
        times, finish = times_to_store(added)
        add_missing(lake, "dim_trip_time", times, ["pickup_datetime", "dropoff_datetime"], stored, finish)

    def load_vendors() -> None:
        add_missing(lake, "dim_vendor", dim_vendor(trips), ["vendor_code", "car_type"], lake.table(TRUSTED, "dim_vendor"))

    run_all([load_times, load_vendors])
    touched = reduce(or_, ((F.col("fleet") == c.fleet.car_type)
                           & either(DROPOFF_YM.name, (row[DROPOFF_YM.name] for row in c.months)) for c in changes))
    stored = lake.table(TRUSTED, "fact_trip").where(touched)
    # Within a fleet, vendor and times name a trip, also where the vendor is NULL. New trips are looked for as
    # well, as a run that stopped midway may have stored their facts.
    key = short_key("fleet", "vendor_id", "trip_time_id")
    changed = facts(located(trips), "fleet").select(key.alias("changed"))
    outdated = kept_aside(lake, "facts", stored.select(key.alias("outdated")).join(
        changed, F.col("outdated") == F.col("changed"), "left_semi"))
    added, finish = facts_to_store(trips)
    lake.replace_partitions(TRUSTED, "fact_trip", added, parts, finish,
                            kept=without(stored, outdated, key == F.col("outdated"), FACT_PLACE))


def apply_to_refined(lake: Lake, changes: ChangeSet) -> None:
    """Put the changed trips into refined, in place of those stored before."""
    fleet, parts = changes.fleet, changes.partitions(MONTH_PARTITION)
    stored = lake.refined(fleet).where(either(MONTH_PARTITION, (row[0] for row in parts)))
    corrected = changes.rows.where("not is_new").select(*fleet.key)
    lake.replace_partitions(REFINED, fleet.raw_table, changes.rows.drop("is_new"), parts, kept=without(
        stored, corrected, null_safe_on(stored, corrected, fleet.key), [MONTH_PARTITION]))


def apply_month(lake: Lake, files: Mapping[str, DataFrame]) -> list[ChangeSet]:
    """Apply one month's rows, by fleet name, to refined and the star; the change sets that aren't empty."""
    found = run_all([lambda n=n, rows=rows: trip_changes(lake, FLEETS[n], rows) for n, rows in files.items()])
    changes = [c for c in found if c.months]
    if changes:
        apply_to_star(lake, changes)
        run_all([lambda c=c: apply_to_refined(lake, c) for c in changes])
    return changes


def delivered_months(src: SourceFolder, fleets: tuple[Fleet, ...] = STREET_HAIL) -> list[dict[str, DataFrame]]:
    """Every month's refined columns by fleet name, in date order, from the regular and the staging tables."""
    months: dict[tuple[int, int], dict[str, DataFrame]] = {}
    for fleet in fleets:
        for table in (fleet.source_table, fleet.staging_table):
            for name in src.files(table):
                _, year, month = parse_source_file(name)
                rows = src.scan_file(table, name).select(*fleet.refined_columns)
                held = months.setdefault((year, month), {})
                rows = conform(rows, fleet.refined_schema)
                held[fleet.name] = held[fleet.name].unionByName(rows) if fleet.name in held else rows
    return [months[month] for month in sorted(months)]
