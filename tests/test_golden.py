"""Hand-made rides through the stored pipeline: refine, repair, one star load, reports, reruns."""

import pytest

from triplake.model import GREEN, SAMPLE, STREET_HAIL, YELLOW
from triplake.operators import reports
from triplake.plans import jobs, pipeline
from triplake.sources import SourceFolder
from triplake.sources.lake import Lake

from .rides import golden_folder


@pytest.fixture()
def lake(spark, scratch):
    src = SourceFolder(spark, golden_folder(scratch))
    lk = Lake(spark, f"{scratch}/lake")
    for f in STREET_HAIL:
        lk.register_source(f, src.path(f.source_table))
    lk.register(STREET_HAIL)
    for f in STREET_HAIL:
        pipeline.refine(lk, f)
        pipeline.repair(lk, f, src.scan(f.staging_table))
    pipeline.load_star(lk)
    return lk


def test_refined_and_star_sizes(lake):
    assert lake.refined(YELLOW).count() == 10
    assert lake.refined(GREEN).count() == 2
    star = pipeline.stored_star(lake)
    facts = star.fact.collect()
    assert len(facts) == 12
    ids = [r.fact_id for r in facts]
    assert ids.count(None) == 2
    assert len({i for i in ids if i is not None}) == 9
    assert star.dim_vendor.count() == 7
    assert star.dim_trip_time.count() == 10


def test_survivor_is_the_charge_not_the_reversal(lake):
    rows = lake.refined(YELLOW).where("VendorID = 2 AND tpep_pickup_datetime = '2023-05-01 08:00:00'").collect()
    assert [r.total_amount for r in rows] == [20.0]


def test_repair_truncates_toward_zero(lake):
    rows = lake.refined(YELLOW).where("tpep_pickup_datetime = '2023-01-15 23:00:00'").collect()
    assert [r.passenger_count for r in rows] == [1]


def test_keys_of_the_first_ride(lake):
    star = pipeline.stored_star(lake)
    vendor = star.dim_vendor.where("vendor_code = 1 AND car_type = 'yellow_taxi'").collect()[0]
    assert vendor.vendor_id == "f3aa0308b7f3799cd2bf04d2d44f0ad2a9f44169600cb826084a9946ab445537"
    assert vendor.vendor_name == "Creative Mobile Technologies, LLC"
    t = star.dim_trip_time.where("pickup_datetime = '2023-02-01 08:00:00'").collect()[0]
    assert t.trip_time_id == "70107a39bce8858ec01d7e7ddb45e33ff61d6968afcc5ee9764ce1aa86dc8553"
    f = star.fact.where(f"trip_time_id = '{t.trip_time_id}'").collect()
    assert {r.fact_id for r in f} == {"e4016165a108931db9a0094568eb69e2c5924107bfad5000912d3d3a3f63a7d3"}


def test_vendor_names(lake):
    names = {(r.vendor_code, r.car_type): r.vendor_name for r in pipeline.stored_star(lake).dim_vendor.collect()}
    assert names[(7, "yellow_taxi")] == "Helix"
    assert names[(7, "green_taxi")] == "Unknown"
    assert names[(5, "yellow_taxi")] == "Unknown"
    assert names[(None, "yellow_taxi")] == "Unknown"


def test_monthly_revenue(lake):
    star = pipeline.stored_star(lake)
    monthly = {(r.dropoff_year, r.dropoff_month): r.total_amount
               for r in reports.monthly_totals(star, "yellow_taxi", SAMPLE).collect()}
    assert monthly == {(2023, 1): 25.0, (2023, 2): 20.0, (2023, 5): 4050.5}
    assert reports.avg_monthly_revenue(star, "yellow_taxi").collect()[0][0] == "R$ 1,365.17"


def test_hourly_passengers(lake):
    star = pipeline.stored_star(lake)
    rows = reports.hourly_passenger_totals(star).collect()
    assert [r.dropoff_hour for r in rows] == sorted(r.dropoff_hour for r in rows)
    by_hour = {r.dropoff_hour: r.avg_hourly_passengers_count for r in rows}
    assert by_hour == {2: "1", 8: "9", 9: None, 23: "1"}


def test_audits(lake):
    star = pipeline.stored_star(lake)
    audit = reports.out_of_sample_audit(star).collect()
    assert [str(r.dropoff_datetime) for r in audit] == ["2008-12-31 23:20:00"]
    complement = reports.outside_period(star).collect()
    assert [str(r.dropoff_datetime) for r in complement] == [
        "2008-12-31 23:20:00", "2009-01-01 00:20:00", "2023-06-01 00:10:00"]


def test_second_load_doubles_facts_not_dimensions(lake):
    pipeline.load_star(lake, "append")
    star = pipeline.stored_star(lake)
    assert star.fact.count() == 24
    assert star.dim_vendor.count() == 7
    assert star.dim_trip_time.count() == 10
    assert reports.avg_monthly_revenue(star, "yellow_taxi").collect()[0][0] == "R$ 2,730.33"


def test_overwrite_and_new_only_loads_converge(lake):
    pipeline.load_star(lake, "append")
    pipeline.load_star(lake, "overwrite")
    assert pipeline.stored_star(lake).fact.count() == 12
    pipeline.load_star(lake, "new_only")
    pipeline.load_star(lake, "new_only")
    assert pipeline.stored_star(lake).fact.count() == 12


def test_integrity(lake):
    row = pipeline.star_integrity(lake).collect()[0]
    assert row.refined_rows == row.fact_rows == 12
    assert row.orphan_vendor_facts == 0 and row.orphan_time_facts == 0
    assert row.null_vendor_facts == 1 and row.null_fact_ids == 2


def test_derived_star_equals_stored_star(spark, lake, scratch):
    derived = jobs.derived_star(spark, scratch)
    stored = pipeline.stored_star(lake)
    for a, b in ((derived.fact, stored.fact), (derived.dim_vendor, stored.dim_vendor),
                 (derived.dim_trip_time, stored.dim_trip_time)):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_empty_period_gives_one_null_row(lake):
    from triplake.model import Period

    star = pipeline.stored_star(lake)
    rows = reports.avg_monthly_revenue(star, "yellow_taxi", Period.months(2030, 1, 5)).collect()
    assert rows == [(None,)]
    assert reports.hourly_passenger_totals(star, Period.months(2030, 1, 5)).collect() == []


def test_keys_and_reports_ignore_the_session_time_zone(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        star = jobs.derived_star(spark, golden_folder(scratch))
        t = star.dim_trip_time.where("pickup_datetime = '2023-02-01 08:00:00'").collect()[0]
        assert t.trip_time_id == "70107a39bce8858ec01d7e7ddb45e33ff61d6968afcc5ee9764ce1aa86dc8553"
        assert (t.pickup_hour, t.dropoff_hour) == (8, 8)
        assert reports.avg_monthly_revenue(star, "yellow_taxi").collect()[0][0] == "R$ 1,365.17"
        by_hour = {r.dropoff_hour: r.avg_hourly_passengers_count for r in reports.hourly_passenger_totals(star).collect()}
        assert by_hour == {2: "1", 8: "9", 9: None, 23: "1"}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
