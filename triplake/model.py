"""Data model of the ride lake: declared schemas, fleets and report periods.

Everything here is configuration. Operators take these objects as parameters, so a new fleet or a new
report window is a new value, not new code.

Timestamps are zone-less (``TIMESTAMP_NTZ``): keys hash the text of pickup and dropoff times and reports
group by their hour, so a session time zone must never shift them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def schema(columns: str) -> T.StructType:
    """Build a StructType from a ``name TYPE, ...`` column list; every column is nullable."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Declared raw schemas, one per fleet, in declared column order. TIMESTAMP columns are declared
# zone-less and the 200-character rescue column as plain STRING.
YELLOW_RAW = schema(
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE, airport_fee DOUBLE, cbd_congestion_fee DOUBLE, "
    "_rescued_data STRING"
)
GREEN_RAW = schema(
    "VendorID BIGINT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID BIGINT, PULocationID BIGINT, DOLocationID BIGINT, "
    "passenger_count BIGINT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_flag DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type BIGINT, trip_type BIGINT, congestion_surcharge DOUBLE, "
    "cbd_congestion_fee DOUBLE, _rescued_data STRING"
)
FHV_RAW = schema(
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ, "
    "PULocationID BIGINT, DOLocationID BIGINT, SR_Flag BIGINT, Affiliated_base_number STRING, "
    "_rescued_data STRING"
)
FHVHV_RAW = schema(
    "hvfhs_license_num STRING, dispatching_base_num STRING, originating_base_num STRING, "
    "request_datetime TIMESTAMP_NTZ, on_scene_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, "
    "dropoff_datetime TIMESTAMP_NTZ, PULocationID BIGINT, DOLocationID BIGINT, trip_miles DOUBLE, "
    "trip_time BIGINT, base_passenger_fare DOUBLE, tolls DOUBLE, bcf DOUBLE, sales_tax DOUBLE, "
    "congestion_surcharge DOUBLE, airport_fee DOUBLE, tips DOUBLE, driver_pay DOUBLE, "
    "shared_request_flag STRING, shared_match_flag STRING, access_a_ride_flag STRING, "
    "wav_request_flag STRING, wav_match_flag STRING, cbd_congestion_fee DOUBLE, _rescued_data STRING"
)

# Trusted star schema.
DIM_VENDOR = schema("vendor_id STRING, vendor_code BIGINT, vendor_name STRING, car_type STRING")
DIM_TRIP_TIME = schema(
    "trip_time_id STRING, pickup_datetime TIMESTAMP_NTZ, pickup_month INT, pickup_hour INT, "
    "dropoff_datetime TIMESTAMP_NTZ, dropoff_month INT, dropoff_hour INT"
)
FACT_TRIP = schema(
    "fact_id STRING, vendor_id STRING, trip_time_id STRING, passenger_count BIGINT, total_amount DOUBLE"
)

# Columns that stored tables are partitioned by, besides their own: facts by fleet label and dropoff month
# (``yyyymm``), trip times by dropoff month.
DROPOFF_YM = T.StructField("dropoff_ym", T.IntegerType(), True)
FACT_PARTITIONS = (T.StructField("fleet", T.StringType(), True), DROPOFF_YM)
TIME_PARTITIONS = (DROPOFF_YM,)

# Vendor code -> name, as published for the street-hail fleets. Code 7 is a yellow-only vendor.
VENDORS_GREEN = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
}
VENDORS_YELLOW = {**VENDORS_GREEN, 7: "Helix"}
UNKNOWN_VENDOR = "Unknown"

# Partition columns that landing adds to every raw table.
PERIOD_COLUMNS = ("source_year", "source_month")


@dataclass(frozen=True)
class Fleet:
    """One fleet of ride records and how the lake treats it.

    ``name`` is the fleet's code in source file names (``<name>_tripdata_<YYYY>-<MM>.parquet``);
    ``source_table`` the table of monthly rows it arrives in; ``raw_table`` its raw-layer name.
    Only fleets with ``refined_columns`` go past the raw layer.
    """

    name: str
    raw_schema: T.StructType
    source_table: str
    raw_table: str
    pickup: str
    dropoff: str
    vendor_names: dict = field(default_factory=dict)
    car_type: str | None = None
    staging_table: str | None = None

    @property
    def refined(self) -> bool:
        return self.car_type is not None

    @property
    def refined_columns(self) -> list[str]:
        """The five refined columns, in stored order."""
        return ["VendorID", "passenger_count", "total_amount", self.pickup, self.dropoff]

    @property
    def key(self) -> list[str]:
        """Deduplication key of refined trips: vendor code and both trip times."""
        return ["VendorID", self.pickup, self.dropoff]

    @property
    def refined_schema(self) -> T.StructType:
        by_name = {f.name: f for f in self.raw_schema.fields}
        return T.StructType([by_name[c] for c in self.refined_columns])

    @property
    def file_prefix(self) -> str:
        return f"{self.name}_tripdata_"


YELLOW = Fleet(
    name="yellow", raw_schema=YELLOW_RAW, source_table="yellow_taxi", raw_table="yellow_taxi",
    pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime", vendor_names=VENDORS_YELLOW,
    car_type="yellow_taxi", staging_table="yellow_staging",
)
GREEN = Fleet(
    name="green", raw_schema=GREEN_RAW, source_table="green_taxi", raw_table="green_taxi",
    pickup="lpep_pickup_datetime", dropoff="lpep_dropoff_datetime", vendor_names=VENDORS_GREEN,
    car_type="green_taxi", staging_table="green_staging",
)
FHV = Fleet(
    name="fhv", raw_schema=FHV_RAW, source_table="fhv_trips", raw_table="fhv",
    pickup="pickup_datetime", dropoff="dropOff_datetime",
)
FHVHV = Fleet(
    name="fhvhv", raw_schema=FHVHV_RAW, source_table="fhvhv_trips", raw_table="fhvhv",
    pickup="pickup_datetime", dropoff="dropoff_datetime",
)

FLEETS = {f.name: f for f in (YELLOW, GREEN, FHV, FHVHV)}
STREET_HAIL = (YELLOW, GREEN)


def fleet(name: str) -> Fleet:
    try:
        return FLEETS[name]
    except KeyError:
        raise ValueError(f"unknown fleet {name!r}; known: {sorted(FLEETS)}") from None


@dataclass(frozen=True, order=True)
class Period:
    """A half-open range of timestamps ``[start, end)``.

    Written as a range, a period filter reaches the Parquet reader as two pushed comparisons, which a
    ``year(ts) = y`` test does not.
    """

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def months(cls, year: int, first: int, last: int) -> Period:
        """Months ``first`` to ``last`` (inclusive) of ``year``."""
        end_year, end_month = (year + 1, 1) if last == 12 else (year, last + 1)
        return cls(dt.datetime(year, first, 1), dt.datetime(end_year, end_month, 1))


# The business sample the reports cover: dropoffs in January-May 2023.
SAMPLE = Period.months(2023, 1, 5)
# Periods whose source files are known to be bad and are landed by the repair job instead.
DEFAULT_EXCLUDED = ((2023, 1),)
