"""How the star's tables are laid out, loaded and counted. All trips and keys are made up."""

import datetime as dt

from pyspark.sql import functions as F

from triplake.functions import year_month
from triplake.model import DIM_TRIP_TIME, DIM_VENDOR, FACT_TRIP, YELLOW
from triplake.operators.star import Star
from triplake.plans import pipeline
from triplake.plans.pipeline import facts_to_store, times_to_store
from triplake.plans.publish import matched_counts
from triplake.sources import REFINED, TRUSTED, Lake
from triplake.sources.lake import placed


def test_trips_move_before_their_keys_are_made(spark, capsys):
    noon = dt.datetime(2023, 1, 1, 12)
    trips = spark.createDataFrame(
        [(1, "a", "yellow", noon, noon, 1.0, 2)], "vendor_code long, vendor_name string, car_type string, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, total_amount double, passenger_count long")
    for rows, finish in (facts_to_store(trips), times_to_store(trips)):
        stored = placed(rows, ["dropoff_ym"], finish)
        stored.explain("extended")
        above, below = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("RebalancePartitions", 1)
        assert "sha2" in above and "sha2" not in below.split("== Physical Plan ==")[0]
        assert stored.count() == 1 and stored.first()["dropoff_ym"] == 202301


def test_trip_times_move_once(spark, capsys):
    start = dt.datetime(2023, 1, 31, 23)
    trips = spark.createDataFrame([(start, start + dt.timedelta(minutes=n % 90)) for n in range(400)],
                                  "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    rows, finish = times_to_store(trips)
    stored = placed(rows, ["dropoff_ym"], finish)
    stored.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert stored.count() == stored.select("trip_time_id").distinct().count() == 90
    assert stored.where(F.col("dropoff_ym") != year_month("dropoff_datetime")).count() == 0


def test_unmatched_keys_are_counted_with_one_move_of_each_table(spark, capsys):
    noon = dt.datetime(2023, 1, 1, 12)
    facts = spark.createDataFrame([("f", vendor, time, 1, 1.0) for vendor, time in (
        ("v", "t"), ("v", "t"), (None, "t"), ("lost", "t"), ("lost", "gone"), ("v", "gone"), ("v", None))], FACT_TRIP)
    vendors = spark.createDataFrame([(key, 1, "a", "yellow") for key in ("v", "unused", None)], DIM_VENDOR)
    times = spark.createDataFrame([(key, noon, 1, 12, noon, 1, 12) for key in ("t", "unused", "idle", None)], DIM_TRIP_TIME)
    counts = matched_counts(Star(facts, F.broadcast(vendors), times))
    counts.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, counts.collect())) == [("dim_trip_time", 4, 2), ("dim_vendor", 3, 1), ("fact_trip", 7, 4)]


def test_loading_only_new_facts_keeps_keys_of_negative_zero(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    lake.register((YELLOW,))
    noon = dt.datetime(2023, 1, 1, 12)
    lake.append(REFINED, YELLOW.raw_table, spark.createDataFrame(
        [(1, 2, -0.0, noon, noon), (2, 2, 0.0, noon, noon), (None, None, 3.5, noon, noon), (None, None, 3.5, noon, noon)],
        YELLOW.refined_schema))
    pipeline.load_star(lake, "new_only", (YELLOW,))
    pipeline.load_star(lake, "new_only", (YELLOW,))
    found = sorted(map(str, lake.star_table("fact_trip").collect()))
    pipeline.load_star(lake, "overwrite", (YELLOW,))
    assert found == sorted(map(str, lake.star_table("fact_trip").collect())) and len(found) == 4
    assert lake.table(TRUSTED, "dim_trip_time").count() == 1
    lake.drop()
