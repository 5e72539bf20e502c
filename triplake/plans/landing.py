"""Landing monthly source files into the raw layer.

A selection of (fleet, year, month) periods is validated on the driver before anything is written,
then each fleet's selected periods are read in one scan under the declared raw schema (the period
filter on ``source_file`` reaches the Parquet reader) and written in one job, partitioned by source
period with dynamic partition overwrite. Landing a period again replaces it whole; a run stopped
midway leaves no period doubled once it is run again, and periods outside a run stay as they were.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import DEFAULT_EXCLUDED, FLEETS, Fleet, fleet
from ..sources.folder import SourceFolder, file_month, file_year, parse_source_file, source_file_name
from ..sources.lake import RAW, Lake
from .concurrent import run_all

log = logging.getLogger(__name__)

LANDED = T.StructType([
    T.StructField("car_type", T.StringType()), T.StructField("source_year", T.IntegerType()),
    T.StructField("source_month", T.IntegerType()), T.StructField("rows", T.LongType()),
])


def select_periods(fleets: str | Sequence[str], years: Sequence[int], months: Sequence[int],
                   exclude: Iterable[tuple[int, int]] = DEFAULT_EXCLUDED) -> list[tuple[Fleet, int, int]]:
    """Fleets x years x months minus excluded (year, month) periods, validated.

    ``fleets`` is ``"all"`` or a list of fleet names. Raises ``ValueError`` on an unknown fleet, an
    empty list or a month outside 1-12.
    """
    names = list(FLEETS) if fleets == "all" else list(fleets)
    if not names or not years or not months:
        raise ValueError("fleets, years and months must each name at least one value")
    chosen = [fleet(n) for n in names]
    for m in months:
        if not isinstance(m, int) or not 1 <= m <= 12:
            raise ValueError(f"month {m!r} is outside 1-12")
    for y in years:
        if not isinstance(y, int) or y < 1:
            raise ValueError(f"year {y!r} is not a positive integer")
    excluded = set(exclude)
    return [(f, y, m) for f in chosen for y in sorted(set(years)) for m in sorted(set(months))
            if (y, m) not in excluded]


@dataclass
class Landing:
    """Outcome of a landing run: row counts of landed periods, and periods without a source file."""

    landed: DataFrame
    missing: list[tuple[str, int, int]] = field(default_factory=list)
    rejected: DataFrame | None = None


def available_periods(source: SourceFolder, f: Fleet) -> set[tuple[int, int]]:
    """(year, month) of every monthly file of fleet ``f`` present in the source folder."""
    return {(p[1], p[2]) for p in map(parse_source_file, source.files(f.source_table)) if p}


def land(source: SourceFolder, lake: Lake, periods: Sequence[tuple[Fleet, int, int]],
         on_missing: str = "fail", available: dict[str, set[tuple[int, int]]] | None = None) -> Landing:
    """Land the given periods; a period without a file fails the run (``on_missing="fail"``,
    before any write) or is reported and skipped (``"skip"``). ``available`` may pass the periods
    already known to have files, by fleet name."""
    by_fleet: dict[str, list[tuple[int, int]]] = {}
    for f, y, m in periods:
        by_fleet.setdefault(f.name, []).append((y, m))
    missing = []
    plan = {}
    for name, wanted in by_fleet.items():
        f = fleet(name)
        present = (available or {}).get(name)
        if present is None:
            present = available_periods(source, f)
        absent = [(name, y, m) for y, m in wanted if (y, m) not in present]
        missing += absent
        keep = sorted({(y, m) for y, m in wanted if (y, m) in present})
        if keep:
            plan[name] = keep
    if missing and on_missing == "fail":
        raise FileNotFoundError(f"no source file for periods {missing}")
    for name in missing:
        log.warning("no source file for %s, skipped", name)

    def land_fleet(name: str, keep: list[tuple[int, int]]) -> None:
        f = fleet(name)
        files = [source_file_name(f, y, m) for y, m in keep]
        rows = (source.scan_files(f.source_table, f.raw_schema, files)
                .withColumns({"source_year": file_year(), "source_month": file_month()}))
        lake.write_periods(f, rows, keep)

    run_all([lambda n=name, k=keep: land_fleet(n, k) for name, keep in plan.items()])
    return Landing(landed=landed_counts(lake, plan), missing=missing)


def landed_counts(lake: Lake, plan: dict[str, list[tuple[int, int]]] | None = None) -> DataFrame:
    """Rows per (fleet, source year, source month) stored in raw, for the given periods or all."""
    frames = []
    names = plan.keys() if plan is not None else [n for n, f in FLEETS.items() if lake.stored(RAW, f.raw_table)]
    for name in names:
        f = fleet(name)
        raw = lake.spark.read.parquet(lake.location(RAW, f.raw_table))
        if plan is not None:
            wanted = F.lit(False)
            for y, m in plan[name]:
                wanted = wanted | ((F.col("source_year") == y) & (F.col("source_month") == m))
            raw = raw.where(wanted)
        frames.append(raw.groupBy("source_year", "source_month")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("car_type"), "source_year", "source_month", "rows"))
    if not frames:
        return lake.spark.createDataFrame([], LANDED)
    return reduce(DataFrame.unionByName, frames)


def land_periods(source: SourceFolder, lake: Lake, fleets: str | Sequence[str] = "all",
                 years: Sequence[int] = (2023,), months: Sequence[int] = tuple(range(1, 13)),
                 exclude: Iterable[tuple[int, int]] = DEFAULT_EXCLUDED) -> DataFrame:
    """Validate the selection, land it and return rows per landed period."""
    periods = select_periods(fleets, years, months, exclude)
    return land(source, lake, periods, on_missing="fail").landed


def land_available(source: SourceFolder, lake: Lake, fleets: Sequence[Fleet],
                   exclude: Iterable[tuple[int, int]] = DEFAULT_EXCLUDED) -> DataFrame:
    """Land every period that has a source file, except excluded ones."""
    excluded = set(exclude)
    available = {f.name: available_periods(source, f) for f in fleets}
    periods = [(f, y, m) for f in fleets for y, m in sorted(available[f.name]) if (y, m) not in excluded]
    return land(source, lake, periods, available=available).landed


# -- control table ------------------------------------------------------------------------------

@dataclass
class ControlDecision:
    """Periods a control table selects, and the control rows it rejects."""

    selected: DataFrame
    rejected: DataFrame


def read_control(control: DataFrame) -> ControlDecision:
    """Decide from an ingest control table which periods to land.

    ``car_type`` is trimmed and lower-cased. Rows with an unknown fleet, a month outside 1-12 or no
    year are rejected. For each (fleet, year, month) the rows with the latest ``updated_at`` decide:
    the period is selected only if all of them say ``ingest`` true, so a NULL or a disagreeing tie
    means not landed. Exact repeats change nothing.
    """
    norm = control.withColumn("car_type", F.lower(F.regexp_replace("car_type", r"^\s+|\s+$", "")))
    valid = (F.col("car_type").isin(list(FLEETS)) & F.col("month").between(1, 12)
             & F.col("year").isNotNull() & F.col("updated_at").isNotNull())
    ok = norm.where(valid).dropDuplicates()
    key = ["car_type", "year", "month"]
    latest = ok.withColumn("_latest", F.max("updated_at").over(Window.partitionBy(*key))) \
        .where(F.col("updated_at") == F.col("_latest"))
    decided = latest.groupBy(*key).agg(F.bool_and(F.coalesce(F.col("ingest"), F.lit(False))).alias("land"))
    return ControlDecision(selected=decided.where("land").select(*key),
                           rejected=norm.where(~valid | valid.isNull()))


def land_from_control(source: SourceFolder, lake: Lake, control: DataFrame) -> Landing:
    """Land the periods a control table selects; periods without a file are reported and skipped.

    The selection has at most one row per fleet and month, so it is brought to the driver as the
    list of periods to land.
    """
    decision = read_control(control)
    rejected = decision.rejected.count()
    if rejected:
        log.warning("%d control rows rejected (unknown fleet or month outside 1-12)", rejected)
    periods = [(fleet(r.car_type), int(r.year), int(r.month)) for r in decision.selected.collect()]
    result = land(source, lake, sorted(periods, key=lambda p: (p[0].name, p[1], p[2])), on_missing="skip")
    result.rejected = decision.rejected
    return result
