"""Physical plans: pushed filters, pruned columns, no Python in the hot path, co-partitioned joins."""

import contextlib
import io

import pytest

from triplake.model import SAMPLE, STREET_HAIL, YELLOW
from triplake.operators import reports
from triplake.plans import jobs, pipeline
from triplake.sources import SourceFolder
from triplake.sources.lake import Lake


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lake(spark, sf0001, tmp_path_factory):
    src = SourceFolder(spark, sf0001)
    lk = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for f in STREET_HAIL:
        lk.register_source(f, src.path(f.source_table))
    lk.register(STREET_HAIL)
    for f in STREET_HAIL:
        pipeline.refine(lk, f)
        pipeline.repair(lk, f, src.scan(f.staging_table))
    pipeline.load_star(lk)
    return lk


def test_report_range_reaches_the_scan(spark, lake):
    df = reports.avg_monthly_revenue(pipeline.stored_star(lake), "yellow_taxi", SAMPLE)
    p = plan(df)
    assert "GreaterThanOrEqual(dropoff_datetime,2023-01-01T00:00)" in p
    assert "LessThan(dropoff_datetime,2023-06-01T00:00)" in p
    assert "EqualTo(car_type,yellow_taxi)" in p


def test_refine_reads_only_refined_columns(spark, sf0001):
    src = SourceFolder(spark, sf0001)
    df = pipeline.refined_rows(jobs.declared_raw(src, YELLOW), YELLOW)
    p = plan(df)
    schema = p[p.index("ReadSchema: "):].split("\n")[0]
    assert "trip_distance" not in schema and "fare_amount" not in schema
    assert "total_amount" in schema


def test_copies_are_counted_by_keys_as_bytes(spark, sf0001):
    copies = jobs.star_second_load(spark, sf0001)
    assert "unhex(fact_id" in plan(copies)
    facts = {r.fact_id for r in jobs.build_star(spark, sf0001).select("fact_id").distinct().collect()}
    rows = copies.collect()
    assert {r.fact_id for r in rows} == facts and len(rows) == len(facts)
    assert all(r.copies % 2 == 0 for r in rows)


def test_no_python_udfs(spark, sf0001):
    for name in ("avg_monthly_total_amount", "avg_hourly_passengers", "star_join", "null_profile",
                 "amount_outliers", "duplicate_report", "harmonised_trips"):
        p = plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_report_period_reaches_every_scan(spark, sf0001):
    p = jobs.hourly_passengers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    filters = [ln for ln in p.splitlines() if "FileScan" in ln]
    assert filters and all("GreaterThanOrEqual" in ln and "dropoff" in ln for ln in filters)


def test_audit_and_hourly_report_are_ordered(spark, sf0001):
    audit = [r.dropoff_datetime for r in jobs.out_of_sample_audit(spark, sf0001).collect()]
    assert audit == sorted(audit) and audit
    hours = [r.dropoff_hour for r in jobs.avg_hourly_passengers(spark, sf0001).collect()]
    assert hours == sorted(hours) and len(hours) == 24
    complement = [r.dropoff_datetime for r in jobs.out_of_sample_complement(spark, sf0001).collect()]
    assert complement == sorted(complement)


def _aggregates_below_exchange(p):
    """The plan tree shows an aggregate directly under an exchange: a map-side combine."""
    tree = p.split("\n\n")[0].splitlines()
    nodes = [ln.strip(" :+-*") for ln in tree]
    return any(a.startswith("Exchange") and "Aggregate" in b.split(" ")[0] for a, b in zip(nodes, nodes[1:]))


def test_dedup_and_distincts_combine_before_the_shuffle(spark, sf0001):
    from triplake.operators.star import dim_trip_time, dim_vendor, harmonise

    src = SourceFolder(spark, sf0001)
    refined = pipeline.refined_rows(jobs.declared_raw(src, YELLOW), YELLOW)
    p = plan(refined)
    assert "partial_max" in p and _aggregates_below_exchange(p)
    trips = harmonise([(refined, YELLOW)])
    for df in (dim_vendor(trips), dim_trip_time(trips)):
        assert _aggregates_below_exchange(plan(df))
    assert not _aggregates_below_exchange(plan(jobs.declared_raw(src, YELLOW).repartition(4, "VendorID")))


def test_no_trip_moves_by_vendor(spark, sf0001):
    for name in ("avg_monthly_total_amount", "star_join", "monthly_total_amount"):
        p = plan(getattr(jobs, name)(spark, sf0001))
        assert "hashpartitioning(vendor_id" not in p and "BroadcastHashJoin" in p, name
