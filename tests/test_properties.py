"""Properties of deduplication, merges and the star, checked against brute force on built rows."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from triplake.model import YELLOW
from triplake.operators.dedup import TRIP_PREFERENCE, dedup
from triplake.operators.merge import missing_copies, upsert
from triplake.operators.star import harmonise, split_star

COLS = "VendorID bigint, passenger_count bigint, total_amount double, tpep_pickup_datetime timestamp_ntz, " \
       "tpep_dropoff_datetime timestamp_ntz"
BASE = dt.datetime(2023, 5, 1, 8, 0)

ride = st.tuples(
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, 0, 1, 2]),
    st.sampled_from([None, -20.0, 0.0, 10.0, 20.0]),
    st.integers(0, 2).map(lambda m: BASE + dt.timedelta(minutes=m)),
    st.integers(0, 1).map(lambda m: BASE + dt.timedelta(minutes=10 + m)),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _best(rows):
    def order(r):
        return ((r[2] is not None, r[2] if r[2] is not None else 0.0),
                (r[1] is not None, r[1] if r[1] is not None else 0))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r[0], r[3], r[4])].append(r)
    return sorted((max(g, key=order) for g in groups.values()), key=str)


@SETTINGS
@given(st.lists(ride, max_size=25))
def test_dedup_matches_brute_force_for_any_partitioning(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    expected = _best(rows)
    for parts in (1, 3):
        got = dedup(df.repartition(parts), YELLOW.key, TRIP_PREFERENCE).collect()
        assert sorted(map(tuple, got), key=str) == expected
    once = dedup(df, YELLOW.key, TRIP_PREFERENCE)
    assert sorted(map(tuple, dedup(once, YELLOW.key, TRIP_PREFERENCE).collect()), key=str) == expected


@SETTINGS
@given(st.lists(ride, max_size=20), st.lists(ride, max_size=20))
def test_missing_copies_keeps_the_larger_count(spark, stored, new):
    s = spark.createDataFrame(stored, COLS)
    n = spark.createDataFrame(new, COLS)
    after = collections.Counter(map(tuple, s.unionByName(missing_copies(n, s)).collect()))
    cs, cn = collections.Counter(stored), collections.Counter(new)
    assert after == {k: max(cs[k], cn[k]) for k in set(cs) | set(cn)}


@SETTINGS
@given(st.lists(ride, max_size=20), st.lists(ride, max_size=20))
def test_upsert_replaces_keys_and_never_duplicates(spark, stored, new):
    s = dedup(spark.createDataFrame(stored, COLS), YELLOW.key, TRIP_PREFERENCE)
    u = dedup(spark.createDataFrame(new, COLS), YELLOW.key, TRIP_PREFERENCE)
    merged = sorted(map(tuple, upsert(s, u, YELLOW.key).collect()), key=str)
    by_key = {(r[0], r[3], r[4]): r for r in _best(stored)}
    by_key.update({(r[0], r[3], r[4]): r for r in _best(new)})
    assert merged == sorted(by_key.values(), key=str)


@SETTINGS
@given(st.lists(ride, min_size=1, max_size=25))
def test_star_keys_resolve_to_one_dimension_row(spark, rows):
    refined = dedup(spark.createDataFrame(rows, COLS), YELLOW.key, TRIP_PREFERENCE)
    star = split_star(harmonise([(refined, YELLOW)]))
    assert star.fact.count() == refined.count()
    dv = star.dim_vendor.groupBy("vendor_id").count()
    assert dv.where("vendor_id IS NOT NULL AND count > 1").count() == 0
    dt_ = star.dim_trip_time.groupBy("trip_time_id").count()
    assert dt_.where("count > 1 OR trip_time_id IS NULL").count() == 0
    matched = star.fact.where(F.col("vendor_id").isNotNull()).join(star.dim_vendor, "vendor_id").count()
    assert matched == star.fact.where(F.col("vendor_id").isNotNull()).count()
    assert star.fact.join(star.dim_trip_time, "trip_time_id").count() == star.fact.count()


def test_missing_copies_spreads_large_counts_in_chunks(spark):
    row = (1, 1, 10.0, BASE, BASE)
    new = spark.createDataFrame([row] * 25, COLS)
    stored = spark.createDataFrame([row] * 3, COLS)
    out = missing_copies(new, stored, chunk=4)
    assert out.count() == 22
    assert out.distinct().count() == 1


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-5, 30).map(lambda x: x / 2)), min_size=1, max_size=60),
       st.sampled_from([10, 50, 10000]))
def test_exact_fences_match_brute_force(spark, rows, accuracy):
    import math

    from triplake.operators.outliers import exact_fences

    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.q1, r.q3) for r in exact_fences(df, ["g"], "x", accuracy).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        v = sorted(x for k, x in rows if k == g)
        n = len(v)
        want[g] = (v[math.ceil(0.25 * n) - 1], v[math.ceil(0.75 * n) - 1])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.integers(-60, 60).map(lambda d: BASE + dt.timedelta(days=d))),
    st.integers(-90, 90),
    st.sampled_from(["yellow_tripdata_2023-05.parquet", "yellow_tripdata_2023-04.parquet", "not-a-month.parquet",
                     None])), max_size=30))
def test_quarantine_split_is_a_partition_of_the_rows(spark, rows):
    from triplake.operators.quality import NEGATIVE_DURATION, STRAY_DATE, screen_periods

    # Rides made up for the test: pickup, dropoff offset in minutes, source file.
    built = [(p, None if p is None else p + dt.timedelta(minutes=m), f) for p, m, f in rows]
    df = spark.createDataFrame(built, "pu timestamp_ntz, dr timestamp_ntz, source_file string")
    got = screen_periods(df, "pu", "dr").collect()
    assert len(got) == len(built)
    for r in got:
        ok_file = r.source_file in ("yellow_tripdata_2023-05.parquet", "yellow_tripdata_2023-04.parquet")
        month = 5 if r.source_file == "yellow_tripdata_2023-05.parquet" else 4
        in_window = ok_file and r.pu is not None and r.pu.year == 2023 and r.pu.month in (month - 1, month)
        if not in_window:
            assert r.reason == STRAY_DATE
        elif r.dr < r.pu:
            assert r.reason == NEGATIVE_DURATION
        else:
            assert r.reason is None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                          st.floats(min_value=-1e6, max_value=1e6)), max_size=20))
def test_conform_matches_truncation_and_rejects_bad_values(spark, values):
    import math

    import pytest

    from triplake.model import schema
    from triplake.operators.conform import conform

    df = spark.createDataFrame([(v,) for v in values], "x double")
    target = schema("x BIGINT")

    def fits(v):
        return v is None or (math.isfinite(v) and -2 ** 63 <= v < 2 ** 63)

    expected = [None if v is None or not fits(v) else math.trunc(v) for v in values]
    assert [r.x for r in conform(df, target, strict=False).collect()] == expected
    if all(fits(v) for v in values):
        assert [r.x for r in conform(df, target).collect()] == expected
    else:
        with pytest.raises(Exception):
            conform(df, target).collect()


@SETTINGS
@given(st.lists(st.tuples(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)))),
    min_size=1, max_size=15))
def test_time_key_hashes_the_documented_text(spark, pairs):
    import hashlib

    from triplake.operators.star import time_key

    def text(ts):
        base = ts.strftime("%Y-%m-%d %H:%M:%S")
        return base + ("." + f"{ts.microsecond:06d}".rstrip("0") if ts.microsecond else "")

    df = spark.createDataFrame(pairs, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = [r.k for r in df.select(time_key().alias("k")).collect()]
    want = [None if d is None else hashlib.sha256((text(p) + text(d)).encode()).hexdigest() for p, d in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(
    st.sampled_from([None, "f3aa0308b7f3799cd2bf04d2d44f0ad2a9f44169600cb826084a9946ab445537"]),
    st.one_of(st.none(), st.integers(-99999999, 99999999).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=15))
def test_fact_key_hashes_the_documented_text(spark, rows):
    import hashlib

    from triplake.operators.star import fact_key

    full = [(v, BASE, BASE + dt.timedelta(minutes=10), a, p) for v, a, p in rows]
    df = spark.createDataFrame(full, "vendor_id string, pickup_datetime timestamp_ntz, "
                                     "dropoff_datetime timestamp_ntz, total_amount double, passenger_count bigint")
    got = [r.k for r in df.select(fact_key().alias("k")).collect()]
    want = []
    for v, pu, do, a, p in full:
        if v is None or a is None or p is None:
            want.append(None)
            continue
        text = v + str(pu) + str(do) + repr(a) + str(p)
        want.append(hashlib.sha256(text.encode()).hexdigest())
    assert got == want
