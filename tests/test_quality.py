"""Data-quality profiles against brute force in pandas, and the laws each one promises."""

import math

import pandas as pd
import pytest

from triplake.plans import jobs


@pytest.fixture(scope="module")
def tables(sf0001):
    return {t: pd.read_parquet(f"{sf0001}/{t}.parquet") for t, _ in jobs.TRIP_TABLES}


def test_null_profile_matches_pandas(spark, sf0001, tables):
    got = {(r.table_name, r.source_file, r.column_name): (r.rows, r.nulls)
           for r in jobs.null_profile(spark, sf0001).collect()}
    want = {}
    for t, df in tables.items():
        for f, g in df.groupby("source_file"):
            for c in df.columns:
                if c != "source_file":
                    want[(t, f, c)] = (len(g), int(g[c].isna().sum()))
    assert got == want


def test_out_of_period_classes_add_up(spark, sf0001):
    for r in jobs.out_of_period_by_file(spark, sf0001).collect():
        assert r.in_month + r.previous_month + r.earlier + r.later == r.rows


def test_drift_outcomes_add_up(spark, sf0001):
    rows = jobs.drift_cast_failures(spark, sf0001).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {
        ("yellow_staging", c) for c in ("passenger_count", "RatecodeID", "payment_type")} | {
        ("green_staging", c) for c in ("passenger_count", "RatecodeID", "payment_type", "trip_type")}
    for r in rows:
        assert r.nulls + r.not_finite + r.out_of_range + r.fractional + r.whole == r.rows


def test_drift_outcomes_on_built_values(spark):
    from triplake.operators.quality import cast_outcomes

    values = [(None,), (float("nan"),), (float("inf"),), (1e19,), (1.5,), (-0.5,), (2.0,), (-9.223372036854775808e18,)]
    r = cast_outcomes(spark.createDataFrame(values, "x double"), ["x"], "t").collect()[0]
    assert (r.rows, r.nulls, r.not_finite, r.out_of_range, r.fractional, r.whole) == (8, 1, 2, 1, 2, 2)


def test_quarantine_and_clean_rows_give_back_the_table(spark, sf0001):
    from triplake.model import YELLOW
    from triplake.operators.quality import screen_periods
    from triplake.sources import SourceFolder

    raw = SourceFolder(spark, sf0001).scan("yellow_taxi")
    screened = screen_periods(raw, YELLOW.pickup, YELLOW.dropoff)
    clean = screened.where("reason IS NULL").drop("reason")
    quarantined = jobs.quarantine_out_of_period(spark, sf0001)
    assert set(quarantined.columns[-1:]) == {"reason"}
    back = clean.unionByName(quarantined.drop("reason"))
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_approx_quartiles_rank_error(spark, sf0001, tables):
    got = jobs.amount_quantiles_approx(spark, sf0001).collect()
    frames = {"yellow": tables["yellow_taxi"], "green": tables["green_taxi"]}
    assert len(got) == sum(df["source_file"].nunique() for df in frames.values())
    for r in got:
        df = frames[r.car_type]
        v = sorted(df.loc[(df.source_file == r.source_file) & df.total_amount.notna(), "total_amount"])
        n = len(v)
        assert r.rows == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)
        assert math.isclose(r.lower_fence, r.q1 - 1.5 * (r.q3 - r.q1))


def test_schema_drift_report(spark, sf0001):
    rows = {(r.table_name, r.column_name): (r.declared_type, r.stored_type)
            for r in jobs.schema_drift_report(spark, sf0001).collect()}
    assert rows[("yellow_staging", "passenger_count")] == ("bigint", "double")
    assert rows[("green_staging", "trip_type")] == ("bigint", "double")
    assert rows[("fhv_trips", "PULocationID")] == ("bigint", "int")
    assert rows[("fhvhv_trips", "cbd_congestion_fee")] == ("double", None)
    assert rows[("yellow_taxi", "source_file")] == (None, "string")
    assert ("yellow_taxi", "VendorID") not in rows
    assert all(t in {"bigint", "int", "double", "string", "timestamp_ntz", None} for v in rows.values() for t in v)


def test_duplicate_report_on_built_rows(spark):
    from triplake.operators.quality import duplicate_profile

    rows = [(None, 1, 1.0), (None, 1, 1.0), (None, 1, 2.0), (1, 1, None), (1, 1, None), (1, 2, 3.0)]
    df = spark.createDataFrame(rows, "v bigint, t bigint, a double")
    r = duplicate_profile(df, ["v", "t"], "x").collect()[0]
    assert (r.rows, r.distinct_rows, r.distinct_keys, r.removed) == (6, 4, 3, 3)
