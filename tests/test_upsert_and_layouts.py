"""Period-by-period merges, and sources laid out as a folder of monthly files."""

import os

from triplake.model import YELLOW
from triplake.plans import landing, upsert
from triplake.sources import SourceFolder
from triplake.sources.lake import Lake

from .rides import YELLOW_FIELDS, write_table, yellow

FEB = "yellow_tripdata_2023-02.parquet"
MAR = "yellow_tripdata_2023-03.parquet"


def _rows():
    # Rides made up for the test.
    return [
        yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10", FEB),
        yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10", FEB),
        yellow(None, 2, 5.0, "2023-02-03 09:00", "2023-02-03 09:10", FEB),
        yellow(2, 1, 9.0, "2022-11-02 09:00", "2022-11-02 09:10", FEB),          # stray date
        yellow(1, 3, 12.0, "2023-02-01 08:00", "2023-02-01 08:10", MAR),          # late row, known key
        yellow(None, 1, 6.0, "2023-03-03 09:00", "2023-03-03 09:10", MAR),
    ]


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_merge_by_period_updates_in_place(spark, scratch):
    write_table(scratch, "yellow_taxi", YELLOW_FIELDS, _rows())
    src = SourceFolder(spark, scratch)
    raw = src.scan_declared("yellow_taxi", YELLOW.raw_schema)
    target, staging = f"{scratch}/refined", f"{scratch}/staging"
    upsert.merge_periods(spark, YELLOW, raw, target, staging, [FEB])
    nov = _files(f"{target}/pickup_ym=202211")
    out = upsert.merge_periods(spark, YELLOW, raw, target, staging, [MAR])
    rows = sorted((tuple(r) for r in out.collect()), key=str)
    assert len(rows) == 4
    late = [r for r in rows if r[0] == 1]
    assert late == [(1, 3, 12.0, late[0][3], late[0][4])]                        # the later file's row
    assert _files(f"{target}/pickup_ym=202211") == nov                            # untouched month kept
    again = sorted((tuple(r) for r in upsert.merge_periods(spark, YELLOW, raw, target, staging, [MAR]).collect()), key=str)
    assert again == rows


def test_folder_of_monthly_files(spark, scratch):
    folder = f"{scratch}/src/yellow_taxi.parquet"
    os.makedirs(folder)
    fields = [(n, t) for n, t in YELLOW_FIELDS if n != "source_file"]
    rows = _rows()
    write_table(folder, "yellow_tripdata_2023-02", fields, [r for r in rows if r["source_file"] == FEB])
    write_table(folder, "yellow_tripdata_2023-03", fields, [r for r in rows if r["source_file"] == MAR])
    src = SourceFolder(spark, f"{scratch}/src")
    assert src.files("yellow_taxi") == [FEB, MAR]
    scanned = src.scan_declared("yellow_taxi", YELLOW.raw_schema)
    assert scanned.where(f"source_file = '{MAR}'").count() == 2
    lake = Lake(spark, f"{scratch}/lake")
    counts = sorted(tuple(r) for r in landing.land_periods(src, lake, ["yellow"], [2023], [2, 3]).collect())
    assert counts == [("yellow", 2023, 2, 4), ("yellow", 2023, 3, 2)]


def test_exclude_periods_drops_only_the_named_files(spark, scratch):
    from triplake.sources import exclude_periods

    write_table(scratch, "yellow_taxi", YELLOW_FIELDS, _rows())
    raw = SourceFolder(spark, scratch).scan("yellow_taxi")
    kept = exclude_periods(raw, YELLOW, [(2023, 3)])
    assert {r.source_file for r in kept.collect()} == {FEB}
    assert kept.count() == 4
    assert exclude_periods(raw, YELLOW, []).count() == 6
