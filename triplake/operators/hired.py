"""Refined trips of the for-hire fleets: who ran the trip, when, between which zones, and what the rider paid."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Fleet
from ..sources.folder import SOURCE_FILE

OPERATORS = {"fhv": "dispatching_base_num", "fhvhv": "hvfhs_license_num"}
FARE = "base_passenger_fare"
ADDED = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips")


def hired_trips(rows: DataFrame, fleet: Fleet) -> DataFrame:
    """One row per trip; rows that differ only in their file are one trip.

    The amount is the fare with everything the rider paid on top, NULL where the fare is NULL or the fleet
    doesn't report fares.
    """
    trips = rows.dropDuplicates([c for c in rows.columns if c != SOURCE_FILE])
    paid = F.lit(None)
    if FARE in rows.columns:
        paid = reduce(add, (F.coalesce(c, F.lit(0.0)) for c in ADDED if c in rows.columns), F.col(FARE))
    return trips.select(
        F.lit(fleet.name).alias("car_type"), F.col(OPERATORS[fleet.name]).alias("operator_code"),
        F.col(fleet.pickup).alias("pickup_datetime"), F.col(fleet.dropoff).alias("dropoff_datetime"),
        *(F.col(c).cast("bigint").alias(c) for c in ("PULocationID", "DOLocationID")),
        paid.cast("double").alias("total_amount"))
