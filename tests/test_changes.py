"""Monthly change sets, and tables replaced by switching to a new version. All rides are made up."""

import pytest
from pyspark.sql import functions as F

from triplake.model import SAMPLE, YELLOW
from triplake.operators import reports
from triplake.plans import changes, pipeline
from triplake.sources import REFINED, TRUSTED, Lake, SourceFolder

from .rides import (GREEN_FIELDS, GREEN_STAGING_FIELDS, YELLOW_FIELDS, YELLOW_STAGING_FIELDS, green, write_table, yellow)

FEB, MAR = "yellow_tripdata_2023-02.parquet", "yellow_tripdata_2023-03.parquet"


@pytest.fixture()
def months(spark, scratch):
    write_table(scratch, "yellow_taxi", YELLOW_FIELDS, [
        yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10", FEB),
        yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10", FEB),
        yellow(None, 2, 5.0, "2023-02-28 23:50", "2023-03-01 00:10", FEB),
        yellow(2, 1, 9.0, "2022-11-02 09:00", "2022-11-02 09:10", FEB),
        yellow(1, None, 12.0, "2023-02-01 08:00", "2023-02-01 08:10", MAR),     # corrects a trip of February
        yellow(None, 3, 5.0, "2023-02-28 23:50", "2023-03-01 00:10", MAR),      # and one without vendor
        yellow(7, 1, 6.0, "2023-03-03 09:00", "2023-03-03 09:10", MAR)])
    write_table(scratch, "green_taxi", GREEN_FIELDS, [
        green(None, 2, 5.0, "2023-02-28 23:50", "2023-03-01 00:10", "green_tripdata_2023-02.parquet")])
    write_table(scratch, "yellow_staging", YELLOW_STAGING_FIELDS, [
        {**yellow(1, 1.9, 7.0, "2023-01-31 23:00", "2023-01-31 23:10"), "source_file": "yellow_tripdata_2023-01.parquet"}])
    write_table(scratch, "green_staging", GREEN_STAGING_FIELDS, [])
    return changes.delivered_months(SourceFolder(spark, scratch))


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    changes.register(lake)
    yield lake
    lake.drop()
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith(lake.prefix)]


def facts(lake):
    return sorted(((r.passenger_count, r.total_amount) for r in lake.star_table("fact_trip").collect()), key=str)


def files(lake, layer, table, where):
    return {r[0] for r in lake.table(layer, table).where(where).select("_metadata.file_path").distinct().collect()}


def test_months_change_refined_facts_and_dimensions_alike(lake, months):
    assert [sorted(m) for m in months] == [["yellow"], ["green", "yellow"], ["yellow"]]
    changes.apply_month(lake, months[0])
    changes.apply_month(lake, months[1])
    assert facts(lake) == [(1, 10.0), (1, 7.0), (1, 9.0), (2, 5.0), (2, 5.0)]
    untouched = files(lake, TRUSTED, "fact_trip", "dropoff_ym in (202211, 202301)")
    found = changes.apply_month(lake, months[2])
    assert {(r.total_amount, r.is_new) for c in found for r in c.rows.collect()} == {(12.0, False), (5.0, False), (6.0, True)}
    assert facts(lake) == [(1, 6.0), (1, 7.0), (1, 9.0), (2, 5.0), (3, 5.0), (None, 12.0)]  # green keeps its own
    assert files(lake, TRUSTED, "fact_trip", "dropoff_ym in (202211, 202301)") == untouched
    assert lake.refined(YELLOW).count() == 5
    check = pipeline.star_integrity(lake).first()
    assert (check.fact_rows, check.orphan_vendor_facts, check.orphan_time_facts, check.refined_rows) == (6, 0, 0, 6)
    assert lake.star_table("dim_trip_time").count() == 5
    assert changes.apply_month(lake, months[2]) == [] and len(facts(lake)) == 6


def test_a_month_stopped_before_refined_is_applied_whole_again(lake, months, monkeypatch):
    changes.apply_month(lake, months[1])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(changes, "apply_to_refined", stop)
        with pytest.raises(RuntimeError):
            changes.apply_month(lake, months[2])
    changes.apply_month(lake, months[2])
    assert facts(lake) == [(1, 6.0), (1, 9.0), (2, 5.0), (3, 5.0), (None, 12.0)]
    assert lake.star_table("dim_trip_time").count() == 4


@pytest.mark.parametrize("few", [0, changes.FEW])
def test_facts_that_stay_do_not_move(lake, months, monkeypatch, few):
    monkeypatch.setattr(changes, "FEW", few)  # beyond it, replaced rows are found by moving the others too
    plans, replace = {}, lake.replace_partitions

    def watched(layer, table, df, found=None, finish=None, kept=None):
        plans[table] = kept._jdf.queryExecution().executedPlan().toString()
        return replace(layer, table, df, found, finish, kept)

    monkeypatch.setattr(lake, "replace_partitions", watched)
    for month in months:
        changes.apply_month(lake, month)
    assert facts(lake) == [(1, 6.0), (1, 7.0), (1, 9.0), (2, 5.0), (3, 5.0), (None, 12.0)]
    assert lake.refined(YELLOW).count() == 5
    for table in ("fact_trip", "yellow_taxi"):
        assert ("partitioning(" in plans[table]) == (few == 0)


def test_a_stopped_overwrite_leaves_the_old_rows(spark, lake):
    vendor = spark.createDataFrame([("a", 1, "one", "yellow_taxi")], "vendor_id string, vendor_code long, vendor_name string, car_type string")
    lake.overwrite(TRUSTED, "dim_vendor", vendor)
    bad = spark.range(100).repartition(4).select(F.col("id").cast("string").alias("vendor_id"), F.col("id").alias("vendor_code"), F.when(
        F.col("id") == 99, F.raise_error(F.lit("stopped"))).cast("string").alias("vendor_name"), F.lit("x").alias("car_type"))
    with pytest.raises(Exception, match="stopped"):
        lake.overwrite(TRUSTED, "dim_vendor", bad)
    assert lake.table(TRUSTED, "dim_vendor").collect() == vendor.collect()
    lake.overwrite(TRUSTED, "dim_vendor", lake.table(TRUSTED, "dim_vendor").unionAll(vendor))  # reads what it replaces
    assert lake.table(TRUSTED, "dim_vendor").count() == 2


def test_reports_on_a_stored_star_read_only_their_months(lake, months):
    for month in months:
        changes.apply_month(lake, month)
    star = pipeline.stored_star(lake)
    trips = reports.fleet_trips(star, "yellow_taxi", SAMPLE)
    plan = trips._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fleet" in plan and "dropoff_ym" in plan and "202305" in plan
    assert "BroadcastHashJoin [vendor_id" in plan
    assert trips.count() == 3  # the trip without vendor has no match
