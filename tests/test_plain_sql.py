"""Every job with plain SQL returns the same multiset of rows as DuckDB does over the tables."""

import pytest

from triplake.plans import jobs
from triplake.plans.plain_sql import plain_sql

from .frames import assert_same, duck, duck_rows, spark_rows

SQL = plain_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_plain_sql(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    expected = duck_rows(duck(sf0001), SQL[name], df.columns)
    assert_same(spark_rows(df), expected)


@pytest.mark.parametrize("name", ["avg_monthly_total_amount", "avg_hourly_passengers", "build_star",
                                  "refine_yellow_upsert", "amount_outliers", "land_from_control"])
def test_matches_plain_sql_larger(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duck_rows(duck(sf001), SQL[name], df.columns)
    assert_same(spark_rows(df), expected)


ODD = ["refine_yellow", "refine_green", "repair_yellow", "repair_green", "build_star", "dim_vendor",
       "dim_trip_time", "avg_monthly_total_amount", "avg_hourly_passengers", "hourly_passengers",
       "monthly_total_amount", "out_of_sample_audit", "out_of_sample_complement", "star_integrity",
       "fact_id_collisions", "duplicate_report", "reversal_pairs", "amount_outliers", "null_profile",
       "out_of_period_by_file", "quarantine_out_of_period", "drift_cast_failures", "land_from_control",
       "land_periods", "refine_yellow_upsert", "may_hourly_mean_passengers", "scan_declared_fhv",
       "schema_drift_report", "star_join", "harmonised_trips", "conform_yellow_staging",
       "fhv_base_activity", "fhvhv_trip_time_drift", "lake_monthly_changes", "peak_trips_under_way",
       "zone_to_zone_trips", "refine_for_hire", "fleet_market_share"]


@pytest.mark.parametrize("name", [n for n in ODD if n in SQL])
def test_matches_plain_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    expected = duck_rows(duck(odd), SQL[name], df.columns)
    assert_same(spark_rows(df), expected)
