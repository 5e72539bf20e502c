"""Harmonising the street-hail fleets and splitting them into a star schema.

``harmonise`` stacks the refined tables of several fleets under common names; ``split_star`` derives
the two dimensions and the fact from that one relation. All of it is lazy column work on one plan:
the only shuffles are the two ``distinct`` steps of the dimensions, and each deduplicates the narrow
natural attributes first (combined per task, so a hot value collapses before the shuffle) and
hashes the surviving rows afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_parts, decode, in_months, short_key, surrogate_key, within, year_month
from ..model import DIM_TRIP_TIME, DIM_VENDOR, DROPOFF_YM, FACT_TRIP, UNKNOWN_VENDOR, Fleet, Period

HARMONISED_COLUMNS = [
    "vendor_code", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime",
    "car_type", "vendor_name", "pickup_month", "pickup_hour", "dropoff_month", "dropoff_hour",
]


def harmonise_fleet(refined: DataFrame, fleet: Fleet) -> DataFrame:
    """One fleet's refined rows under common names, tagged with fleet and vendor name."""
    renamed = refined.select(
        F.col("VendorID").alias("vendor_code"),
        "passenger_count",
        "total_amount",
        F.col(fleet.pickup).alias("pickup_datetime"),
        F.col(fleet.dropoff).alias("dropoff_datetime"),
    )
    return renamed.withColumns({
        "car_type": F.lit(fleet.car_type),
        "vendor_name": decode("vendor_code", fleet.vendor_names, UNKNOWN_VENDOR),
    })


def harmonise(frames: list[tuple[DataFrame, Fleet]]) -> DataFrame:
    """Stack refined fleets by column name, duplicates kept, with calendar parts of both times."""
    stacked = reduce(DataFrame.unionByName, [harmonise_fleet(df, f) for df, f in frames])
    return stacked.withColumns({
        **calendar_parts("pickup", "pickup_datetime"),
        **calendar_parts("dropoff", "dropoff_datetime"),
    }).select(*HARMONISED_COLUMNS)


def vendor_key(code="vendor_code", name="vendor_name", car_type="car_type"):
    """``vendor_id``: hash of vendor code, vendor name and fleet label."""
    return surrogate_key(code, name, car_type)


def time_key(pickup="pickup_datetime", dropoff="dropoff_datetime"):
    """``trip_time_id``: hash of the pickup and dropoff times."""
    return surrogate_key(pickup, dropoff)


def fact_key():
    """``fact_id``: hash of vendor key, both times, amount and passenger count, in that order."""
    return surrogate_key("vendor_id", "pickup_datetime", "dropoff_datetime", "total_amount",
                         "passenger_count")


@dataclass
class Star:
    """The three star tables as DataFrames (stored or lazily derived).

    A stored star also has the facts and trip times with the columns they are partitioned by, so that
    reports over a fleet or a period read only its partitions.
    """

    fact: DataFrame
    dim_vendor: DataFrame
    dim_trip_time: DataFrame
    stored_facts: DataFrame | None = None
    stored_times: DataFrame | None = None

    def facts_in(self, period: Period | None = None, car_type: str | None = None) -> DataFrame:
        """Facts that may belong to the fleet and to a dropoff in ``period``; joins settle the rest."""
        if self.stored_facts is None:
            return self.fact
        facts = self.stored_facts
        if car_type is not None:
            facts = facts.where(F.col("fleet") == car_type)
        if period is not None:
            facts = facts.where(in_months(DROPOFF_YM.name, period))
        return facts.select(*FACT_TRIP.fieldNames())

    def times_in(self, period: Period | None = None) -> DataFrame:
        """Trip times with a dropoff in ``period``."""
        if period is None:
            return self.dim_trip_time
        if self.stored_times is None:
            return self.dim_trip_time.where(within("dropoff_datetime", period))
        times = self.stored_times.where(in_months(DROPOFF_YM.name, period) & within("dropoff_datetime", period))
        return times.select(*DIM_TRIP_TIME.fieldNames())


def dim_vendor(trips: DataFrame) -> DataFrame:
    """Distinct (vendor code, fleet) pairs of harmonised trips with name and key; NULL is one code."""
    pairs = trips.select("vendor_code", "vendor_name", "car_type").distinct()
    return pairs.withColumn("vendor_id", vendor_key()).select(*DIM_VENDOR.fieldNames())


def dim_trip_time(trips: DataFrame) -> DataFrame:
    """Distinct (pickup, dropoff) pairs of harmonised trips, with key and month and hour parts.

    The narrow pairs are deduplicated first, combined per task before the shuffle, so a pair shared
    by a third of all trips collapses map-side; the key is hashed on the surviving rows only.
    """
    return described_times(trip_times(trips))


def trip_times(trips: DataFrame) -> DataFrame:
    """Distinct (pickup, dropoff) pairs."""
    return trips.select("pickup_datetime", "dropoff_datetime").distinct()


def described_times(pairs: DataFrame, *kept: str) -> DataFrame:
    """The pairs with their key and month and hour parts, and with the columns ``kept``."""
    return pairs.withColumns({
        "trip_time_id": time_key(),
        **calendar_parts("pickup", "pickup_datetime"),
        **calendar_parts("dropoff", "dropoff_datetime"),
    }).select(*DIM_TRIP_TIME.fieldNames(), *kept)


def located(trips: DataFrame) -> DataFrame:
    """Harmonised trips with the columns their facts are stored by."""
    return trips.withColumns({"fleet": F.col("car_type"), DROPOFF_YM.name: year_month("dropoff_datetime")})


def facts(trips: DataFrame, *kept: str) -> DataFrame:
    """One fact per harmonised trip, no deduplication, with the trips' columns ``kept``.

    ``vendor_id`` is derived in a step of its own before ``fact_id`` reads it, so an input column of
    the same name can never be hashed by mistake.
    """
    return with_trip_keys(trips.withColumn("vendor_id", vendor_key())).select(*FACT_TRIP.fieldNames(), *kept)


def with_trip_keys(rows: DataFrame) -> DataFrame:
    """Rows that know their vendor's key, with the two keys that tell trips apart."""
    return rows.withColumns({"trip_time_id": time_key(), "fact_id": fact_key()})


def is_held() -> Column:
    """Of ``key_counts``: the dimension has the key."""
    return F.col("key").isNotNull() & (F.col("held") > 0)


def key_counts(facts: DataFrame, dimension: DataFrame, name: str, *sums: str) -> DataFrame:
    """How many facts carry each value of the key ``name``, how many dimension rows hold it, and the facts' totals ``sums``.

    Both sides are counted together, so each moves once, and with short keys.
    """
    key = short_key(name).alias("key")
    carried = facts.select(key, F.lit(1).alias("facts"), F.lit(0).alias("held"), *sums)
    held = dimension.select(key, F.lit(0).alias("facts"), F.lit(1).alias("held"), *(F.lit(0).alias(s) for s in sums))
    return carried.unionByName(held).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("facts", "held", *sums)))


def split_star(trips: DataFrame) -> Star:
    """Split harmonised trips into fact, vendor dimension and trip-time dimension."""
    return Star(fact=facts(trips), dim_vendor=dim_vendor(trips), dim_trip_time=dim_trip_time(trips))
