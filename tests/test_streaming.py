"""Continuous refinement: each key once across batches and across a restart from stored progress."""

import os

from triplake.model import YELLOW
from triplake.streaming import start_refine_stream

from .rides import YELLOW_FIELDS, write_table, yellow

FIELDS = [(n, t) for n, t in YELLOW_FIELDS if n != "source_file"]


def _month(folder, name, rows):
    write_table(folder, name, FIELDS, rows)


def test_keys_once_across_batches_and_restart(spark, scratch):
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    # Rides made up for the test.
    feb = [yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"),
           yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"),
           yellow(None, 2, 5.0, "2023-02-03 09:00", "2023-02-03 09:10")]
    mar = [yellow(1, 3, -10.0, "2023-02-01 08:00", "2023-02-01 08:10"),   # late row of a known key
           yellow(None, 1, 6.0, "2023-02-03 09:00", "2023-02-03 09:10"),  # NULL vendor, known key
           yellow(2, 1, 7.0, "2023-03-04 10:00", "2023-03-04 10:20")]
    _month(src, "yellow_tripdata_2023-02", feb)
    _month(src, "yellow_tripdata_2023-03", mar)
    schema = spark.read.parquet(src).schema
    start_refine_stream(spark, YELLOW, src, schema, sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).collect()
    assert len(first) == 3

    # A restart with one more file resumes from stored progress: nothing repeated, nothing lost.
    apr = [yellow(2, 1, 8.0, "2023-03-04 10:00", "2023-03-04 10:20"),
           yellow(6, 1, 9.0, "2023-04-05 11:00", "2023-04-05 11:30")]
    _month(src, "yellow_tripdata_2023-04", apr)
    start_refine_stream(spark, YELLOW, src, schema, sink, ckpt).awaitTermination()
    rows = spark.read.parquet(sink).select(*YELLOW.refined_columns).collect()
    keys = [(r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime) for r in rows]
    assert len(keys) == len(set(keys)) == 4
    raw = [(r["VendorID"], r["tpep_pickup_datetime"], r["tpep_dropoff_datetime"], r["passenger_count"],
            r["total_amount"]) for r in feb + mar + apr]
    for r in rows:
        key = (r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.passenger_count, r.total_amount)
        assert key in raw


def test_stream_job_emits_each_raw_key_once_from_a_raw_row(spark, sf0001):
    import duckdb

    from triplake.plans import jobs

    rows = jobs.refine_yellow_stream(spark, sf0001).collect()
    keys = [(r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime) for r in rows]
    assert len(keys) == len(set(keys))
    con = duckdb.connect()
    raw = con.sql(f"SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime "
                  f"FROM read_parquet('{sf0001}/yellow_taxi.parquet')").fetchall()
    assert set(keys) == {(r[0], r[3], r[4]) for r in raw}
    raw_rows = set(raw)
    assert all(tuple(r) in raw_rows for r in rows)
