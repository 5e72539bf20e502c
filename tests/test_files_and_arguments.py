"""Source files with drift and odd layouts, and landing parameters."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from triplake.model import FHV, GREEN, YELLOW, schema
from triplake.operators.conform import conform
from triplake.plans import landing
from triplake.sources import SourceFolder
from triplake.sources.lake import RAW, Lake

from .rides import GREEN_FIELDS, YELLOW_FIELDS, green, write_table, yellow


def _write(path, table):
    pq.write_table(table, path)


def test_declared_scan_widens_matches_case_and_fills_missing(spark, scratch):
    t = pa.table({"DISPATCHING_BASE_NUM": ["B00001 "], "pickup_datetime": pa.array([None], pa.timestamp("us")),
                  "dropoff_datetime": pa.array([None], pa.timestamp("us")),
                  "PULocationID": pa.array([7], pa.int32()), "DOLocationID": pa.array([None], pa.int32()),
                  "SR_Flag": pa.array([1], pa.int32()), "source_file": ["fhv_tripdata_2023-02.parquet"]})
    _write(f"{scratch}/fhv_trips.parquet", t)
    df = SourceFolder(spark, scratch).scan_declared("fhv_trips", FHV.raw_schema, with_source=False)
    assert df.schema == FHV.raw_schema
    r = df.collect()[0]
    assert r.dispatching_base_num == "B00001 "
    assert r.PULocationID == 7 and r.SR_Flag == 1 and r.DOLocationID is None
    assert r.Affiliated_base_number is None and r._rescued_data is None


def test_double_read_as_bigint_fails_once_the_column_is_read(spark, scratch):
    _write(f"{scratch}/t.parquet", pa.table({"a": pa.array([1.5]), "b": pa.array([1], pa.int64())}))
    declared = schema("a BIGINT, b BIGINT")
    reader = spark.read.schema(declared).parquet(f"{scratch}/t.parquet")
    assert reader.select("b").collect()[0].b == 1
    with pytest.raises(Exception):
        reader.select("a").collect()


def test_strict_cast_fails_on_nan_and_try_cast_gives_null(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (float("nan"),)], "x double")
    target = schema("x BIGINT")
    with pytest.raises(Exception):
        conform(df, target).collect()
    assert [r.x for r in conform(df.where(~F.isnan("x")), target).collect()] == [1, -1]
    assert [r.x for r in conform(df, target, strict=False).collect()] == [1, -1, None]


def test_strict_cast_fails_on_infinity_and_range(spark):
    target = schema("x BIGINT")
    for v in (float("inf"), 1e19, -1e19):
        with pytest.raises(Exception):
            conform(spark.createDataFrame([(v,)], "x double"), target).collect()


def test_selection_counts_and_exclusion():
    periods = landing.select_periods("all", [2023], [1, 2, 3, 4, 5])
    assert len(periods) == 16
    assert all((y, m) != (2023, 1) for _, y, m in periods)
    assert len(landing.select_periods("all", [2023], [1, 2, 3, 4, 5], exclude=())) == 20


@pytest.mark.parametrize("fleets,years,months", [
    (["limousine"], [2023], [1]), ([], [2023], [1]), (["yellow"], [], [1]), (["yellow"], [2023], []),
    (["yellow"], [2023], [13]), (["yellow"], [2023], [0]),
])
def test_bad_parameters_raise_before_any_write(spark, scratch, fleets, years, months):
    lake = Lake(spark, f"{scratch}/lake")
    with pytest.raises(ValueError):
        landing.land_periods(SourceFolder(spark, scratch), lake, fleets, years, months)
    assert not lake.stored(RAW, YELLOW.raw_table)


def _small_source(spark, folder):
    # Rides made up for the test.
    rows = [yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"),
            yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"),
            yellow(2, 1, 11.0, "2023-03-05 08:00", "2023-03-05 08:10"),
            yellow(2, 1, 12.0, "2023-02-28 23:00", "2023-02-28 23:10", "yellow_tripdata_2023-03.parquet")]
    write_table(folder, "yellow_taxi", YELLOW_FIELDS, rows)
    write_table(folder, "green_taxi", GREEN_FIELDS, [green(1, 1, 5.0, "2023-02-02 10:00", "2023-02-02 10:05")])
    return SourceFolder(spark, folder)


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_replaces_relanded_periods_and_keeps_others(spark, scratch):
    src = _small_source(spark, scratch)
    lake = Lake(spark, f"{scratch}/lake")
    first = _counts(landing.land_periods(src, lake, ["yellow"], [2023], [2, 3]))
    assert first == [("yellow", 2023, 2, 2), ("yellow", 2023, 3, 2)]
    again = _counts(landing.land_periods(src, lake, ["yellow"], [2023], [3]))
    assert again == [("yellow", 2023, 3, 2)]
    assert _counts(landing.landed_counts(lake)) == first
    lake.register((YELLOW, GREEN))
    assert lake.raw(YELLOW).count() == 4
    assert lake.raw(YELLOW).columns[-2:] == ["source_year", "source_month"]


def test_missing_selected_file_fails_without_writing(spark, scratch):
    src = _small_source(spark, scratch)
    lake = Lake(spark, f"{scratch}/lake")
    with pytest.raises(FileNotFoundError):
        landing.land_periods(src, lake, ["yellow", "green"], [2023], [2, 4])
    assert not lake.stored(RAW, YELLOW.raw_table)
    assert not lake.stored(RAW, GREEN.raw_table)


def test_registering_twice_changes_nothing(spark, scratch):
    src = _small_source(spark, scratch)
    lake = Lake(spark, f"{scratch}/lake")
    landing.land_periods(src, lake, ["yellow"], [2023], [2, 3])
    lake.register((YELLOW,))
    before = (lake.raw(YELLOW).count(), spark.sql(f"DESCRIBE TABLE EXTENDED {lake.name(RAW, 'yellow_taxi')}").collect())
    lake.register((YELLOW,))
    after = (lake.raw(YELLOW).count(), spark.sql(f"DESCRIBE TABLE EXTENDED {lake.name(RAW, 'yellow_taxi')}").collect())
    assert before == after


def test_control_table_decisions(spark, scratch):
    import datetime as dt

    t = dt.datetime
    # Control rows made up for the test.
    rows = [
        (" Yellow ", 2023, 2, True, t(2023, 7, 1)),     # normalised, landed
        ("yellow", 2023, 3, True, t(2023, 7, 1)),
        ("yellow", 2023, 3, False, t(2023, 7, 2)),      # later row says no
        ("green", 2023, 2, True, t(2023, 7, 1)),
        ("green", 2023, 2, False, t(2023, 7, 1)),       # disagreeing tie
        ("green", 2023, 3, None, t(2023, 7, 1)),        # NULL means no
        ("yellow", 2023, 13, True, t(2023, 7, 1)),      # rejected
        ("limousine", 2023, 2, True, t(2023, 7, 1)),    # rejected
        ("yellow", 2023, 2, True, t(2023, 7, 1)),       # exact repeat after normalising
    ]
    control = spark.createDataFrame(rows, "car_type string, year int, month int, ingest boolean, updated_at timestamp_ntz")
    decision = landing.read_control(control)
    assert sorted(tuple(r) for r in decision.selected.collect()) == [("yellow", 2023, 2)]
    assert decision.rejected.count() == 2


def test_control_landing_reports_missing_and_rejected(spark, sf0001, scratch):
    src = SourceFolder(spark, sf0001)
    control = spark.read.parquet(src.path("ingest_control"))
    result = landing.land_from_control(src, Lake(spark, f"{scratch}/lake"), control)
    assert result.missing == [("yellow", 2024, 1)]
    assert sorted((r.car_type, r.month) for r in result.rejected.collect()) == [("limousine", 3), ("yellow", 13)]
    landed = {(r.car_type, r.source_year, r.source_month) for r in result.landed.collect()}
    assert ("fhv", 2023, 1) in landed and ("yellow", 2023, 1) not in landed and ("green", 2023, 2) not in landed


def test_counts_of_an_empty_lake(spark, scratch):
    assert Lake(spark, f"{scratch}/empty").counts().collect() == []


def test_absent_source_table_reports_missing_periods(spark, scratch):
    src = _small_source(spark, scratch)
    lake = Lake(spark, f"{scratch}/lake")
    with pytest.raises(FileNotFoundError):
        landing.land_periods(src, lake, ["yellow", "fhv"], [2023], [2])
    assert not lake.stored(RAW, YELLOW.raw_table)
    result = landing.land(src, lake, landing.select_periods(["yellow", "fhv"], [2023], [2]), on_missing="skip")
    assert result.missing == [("fhv", 2023, 2)]
    assert sorted(tuple(r) for r in result.landed.collect()) == [("yellow", 2023, 2, 2)]
