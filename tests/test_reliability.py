"""Drifting monthly files, emptied months and session settings. All rides are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from triplake.model import STREET_HAIL, YELLOW, schema
from triplake.operators.conform import conform
from triplake.operators.quality import duration_drift
from triplake.plans import jobs, landing
from triplake.session import cluster_conf
from triplake.sources import SourceFolder
from triplake.sources.lake import Lake

from .rides import GREEN_FIELDS, YELLOW_FIELDS, golden_folder, green, ts, write_table, yellow


def test_stream_refines_every_month(spark, scratch):
    write_table(scratch, "yellow_taxi", YELLOW_FIELDS, [
        yellow(1, 1, 5.0, "2023-01-05 08:00", "2023-01-05 08:10"), yellow(1, 1, 6.0, "2023-02-05 08:00", "2023-02-05 08:10")])
    assert sorted(r.total_amount for r in jobs.refine_yellow_stream(spark, scratch).collect()) == [5.0, 6.0]


def test_month_landed_again_without_rows_is_emptied(spark, scratch):
    rows = [yellow(1, 1, 5.0, f"2023-0{m}-05 08:00", f"2023-0{m}-05 08:10") for m in (2, 3)]
    folder = f"{scratch}/yellow_taxi.parquet"
    import os
    os.makedirs(folder)
    for row in rows:
        name = row.pop("source_file")
        arrays = {n: pa.array([row.get(n)], {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}.get(
            t, pa.timestamp("us"))) for n, t in YELLOW_FIELDS if n != "source_file"}
        pq.write_table(pa.table(arrays), f"{folder}/{name}")
    lake = Lake(spark, f"{scratch}/lake")
    first = landing.land_periods(SourceFolder(spark, scratch), lake, ["yellow"], [2023], [2, 3], exclude=())
    assert sorted((r.source_month, r.rows) for r in first.collect()) == [(2, 1), (3, 1)]
    pq.write_table(pa.table(arrays).slice(0, 0), f"{folder}/yellow_tripdata_2023-03.parquet")
    spark.catalog.clearCache()
    again = landing.land_periods(SourceFolder(spark, scratch), lake, ["yellow"], [2023], [2, 3], exclude=())
    assert [(r.source_month, r.rows) for r in again.collect()] == [(2, 1)]


def test_columns_and_types_of_every_monthly_file_count(spark, scratch):
    import os
    os.makedirs(f"{scratch}/yellow_taxi.parquet")
    for month, table in (("02", {"VendorID": pa.array([1], pa.int64()), "passenger_count": pa.array([1], pa.int64())}),
                         ("03", {"VendorID": pa.array([2], pa.int64()), "passenger_count": pa.array([1.5]), "new": ["x"]})):
        pq.write_table(pa.table(table), f"{scratch}/yellow_taxi.parquet/yellow_tripdata_2023-{month}.parquet")
    src = SourceFolder(spark, scratch)
    rows = {r.VendorID: (r.passenger_count, r.new, r.source_file[-10:]) for r in src.scan("yellow_taxi").collect()}
    assert rows == {1: (1.0, None, "02.parquet"), 2: (1.5, "x", "03.parquet")}
    from triplake.operators.quality import schema_drift_frame
    drift = schema_drift_frame(spark, [("t", [s for s, _ in src.schemas("yellow_taxi")], schema(
        "VendorID BIGINT, passenger_count BIGINT, gone STRING"))])
    assert {tuple(r)[1:] for r in drift.collect()} == {
        ("passenger_count", "bigint", "double"), ("gone", "string", None), ("new", None, "string")}


def test_strict_cast_needs_every_column(spark):
    df, target = spark.createDataFrame([(1,)], "a int"), schema("a INT, b INT")
    with pytest.raises(ValueError):
        conform(df, target)
    assert conform(df, target, strict=False).collect() == [(1, None)]


def test_durations_ignore_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(ts("2023-03-12 01:50"), ts("2023-03-12 03:10"), 4800)],
                                   "a timestamp_ntz, b timestamp_ntz, seconds bigint")
        assert duration_drift(df, [], "a", "b", "seconds").collect()[0].differs == 0
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_lake_registers_under_the_largest_settings_and_counts_beside_views(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    lake = Lake(spark, f"{scratch}/lake")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", cluster_conf(100 * 2 ** 40)["spark.sql.shuffle.partitions"])
        lake.register(STREET_HAIL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.range(1).createOrReplaceTempView("passing_view")
    try:
        assert {r.rows for r in lake.counts().collect()} == {0}
    finally:
        spark.catalog.dropTempView("passing_view")


def test_zone_hours_and_late_rows(spark, scratch):
    golden_folder(scratch)
    write_table(scratch, "taxi_zones", [("LocationID", "bigint"), ("Borough", "string"), ("Zone", "string")],
                [{"LocationID": 132, "Borough": "Queens", "Zone": "Airport"}])
    rows = {(r.PULocationID, r.dropoff_hour): r for r in jobs.pickups_by_zone_hour(spark, scratch).collect()}
    eight = rows[132, 8]
    assert (eight.trips, eight.passengers, eight.revenue, eight.zone) == (4, 7, 4040.5, "Airport")
    assert rows[74, 8].zone is None and rows[132, 9].passengers is None

    late = yellow(1, 1, 10.0, "2023-01-31 23:00", "2023-01-31 23:10", "yellow_tripdata_2023-02.parquet")
    write_table(scratch, "yellow_taxi", YELLOW_FIELDS, [late, late, yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10")])
    write_table(scratch, "yellow_staging", YELLOW_FIELDS, [{**late, "source_file": "yellow_tripdata_2023-01.parquet"}])
    write_table(scratch, "green_taxi", GREEN_FIELDS, [green(1, 1, 1.0, "2023-02-01 08:00", "2023-02-01 08:10")])
    got = {(r.car_type, r.source_file[-10:-8]): (r.trips, r.late_trips, r.kept_twice)
           for r in jobs.refined_late_rows(spark, scratch).collect()}
    assert got == {("yellow", "02"): (2, 1, 1), ("yellow", "01"): (1, 0, 0), ("green", "02"): (1, 0, 0)}


def test_wait_times_by_rank(spark):
    from triplake.operators.zones import wait_times
    trips = spark.createDataFrame(
        [("HV1", 1, ts(f"2023-02-01 08:00:{s:02d}"), ts("2023-02-01 08:01:00"), "f") for s in range(10)]
        + [("HV1", 1, None, ts("2023-02-01 08:02:00"), "f"), ("HV1", 1, ts("2023-02-01 08:00:00"), ts("2023-02-01 08:01:00"), "g")],
        "hvfhs_license_num string, PULocationID int, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, source_file string")
    zones = spark.createDataFrame([(1, "B", "Z")], "LocationID long, Borough string, Zone string")
    assert [tuple(r) for r in wait_times(trips, zones).collect()] == [("HV1", 1, "B", "Z", 8, 11, 10, 55, 59)]


def test_refined_table_holds_only_rows_outside_the_quarantine(spark, scratch):
    folder = golden_folder(scratch)
    held = jobs.quarantine_out_of_period(spark, folder)
    database = held.select("_metadata.file_path").first()[0].split("/raw/")[0]
    refined = spark.read.parquet(f"{database}/refined/{YELLOW.raw_table}-*")  # the one version written
    assert refined.where("year(tpep_pickup_datetime) < 2023").count() == 0 and refined.count() > 0
    assert held.where("year(tpep_pickup_datetime) < 2023").count() == 2
