"""Builds small source folders of ride files for tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from triplake.model import GREEN_RAW, YELLOW_RAW

_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
          "int": pa.int32()}


def ts(text):
    return dt.datetime.fromisoformat(text)


def write_table(folder, name, schema_fields, rows):
    """Write ``rows`` (dicts) as ``<folder>/<name>.parquet`` with the given (name, sql type) fields;
    fields a row lacks are NULL."""
    arrays = {n: pa.array([r.get(n) for r in rows], type=_ARROW[t]) for n, t in schema_fields}
    pq.write_table(pa.table(arrays), f"{folder}/{name}.parquet")


def stored_fields(declared, drop=("cbd_congestion_fee",), extra=(("source_file", "string"),), override=None):
    override = override or {}
    fields = [(f.name, override.get(f.name, f.dataType.simpleString())) for f in declared.fields
              if f.name not in drop]
    return fields + list(extra)


YELLOW_FIELDS = stored_fields(YELLOW_RAW)
GREEN_FIELDS = stored_fields(GREEN_RAW)
YELLOW_STAGING_FIELDS = stored_fields(YELLOW_RAW, drop=("cbd_congestion_fee", "_rescued_data"),
                                      override={"passenger_count": "double", "RatecodeID": "double",
                                                "payment_type": "double"})
GREEN_STAGING_FIELDS = stored_fields(GREEN_RAW, drop=("cbd_congestion_fee", "_rescued_data"),
                                     override={"passenger_count": "double", "RatecodeID": "double",
                                               "payment_type": "double", "trip_type": "double"})


def yellow(vendor, passengers, amount, pickup, dropoff, source_file=None):
    p = ts(pickup)
    return {"VendorID": vendor, "passenger_count": passengers, "total_amount": amount,
            "tpep_pickup_datetime": p, "tpep_dropoff_datetime": ts(dropoff), "PULocationID": 132,
            "DOLocationID": 1,
            "source_file": source_file or f"yellow_tripdata_{p.year:04d}-{p.month:02d}.parquet"}


def green(vendor, passengers, amount, pickup, dropoff, source_file=None):
    p = ts(pickup)
    return {"VendorID": vendor, "passenger_count": passengers, "total_amount": amount,
            "lpep_pickup_datetime": p, "lpep_dropoff_datetime": ts(dropoff), "PULocationID": 74,
            "DOLocationID": 1,
            "source_file": source_file or f"green_tripdata_{p.year:04d}-{p.month:02d}.parquet"}


# Hand-made rides, each exercising one rule (made up for the tests; no real trips).
GOLDEN_YELLOW = [
    yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"),      # ordinary trip
    yellow(1, 1, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"),      # exact duplicate
    yellow(2, 2, 20.0, "2023-05-01 08:00", "2023-05-01 08:30"),      # survivor of its key
    yellow(2, 2, -20.0, "2023-05-01 08:00", "2023-05-01 08:30"),     # reversal with the same key
    yellow(7, None, 30.0, "2023-05-02 09:00", "2023-05-02 09:15"),   # Helix; NULL fact_id; all-NULL hour
    yellow(5, 3, 4000.5, "2023-05-03 07:50", "2023-05-03 08:05"),    # Unknown vendor; outlier
    yellow(None, 1, 15.0, "2023-03-12 02:10", "2023-03-12 02:30"),   # NULL vendor: hourly only
    yellow(1, 4, 50.0, "2023-05-31 23:50", "2023-06-01 00:10"),      # June dropoff
    yellow(2, 1, 7.0, "2008-12-31 23:00", "2008-12-31 23:20", "yellow_tripdata_2023-02.parquet"),
    yellow(2, 1, 8.0, "2009-01-01 00:05", "2009-01-01 00:20", "yellow_tripdata_2023-02.parquet"),
]
GOLDEN_GREEN = [
    green(7, 2, 12.0, "2023-05-01 08:00", "2023-05-01 08:30"),       # 7 is Unknown for green
    green(6, 0, 9.0, "2023-04-10 23:00", "2023-04-10 23:30"),        # zero passengers
]
GOLDEN_YELLOW_STAGING = [
    {**yellow(1, 1.9, 25.0, "2023-01-15 23:00", "2023-01-15 23:10"), "source_file": "yellow_tripdata_2023-01.parquet"},
    {**yellow(1, 1.0, 10.0, "2023-02-01 08:00", "2023-02-01 08:10"), "source_file": "yellow_tripdata_2023-01.parquet"},
]


def golden_folder(folder):
    write_table(folder, "yellow_taxi", YELLOW_FIELDS, GOLDEN_YELLOW)
    write_table(folder, "green_taxi", GREEN_FIELDS, GOLDEN_GREEN)
    write_table(folder, "yellow_staging", YELLOW_STAGING_FIELDS, GOLDEN_YELLOW_STAGING)
    write_table(folder, "green_staging", GREEN_STAGING_FIELDS, [])
    return folder
