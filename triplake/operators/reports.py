"""Business reports over the star schema.

Every report filters the trip-time dimension by a half-open dropoff range first, so the range reaches
the scan of a stored dimension as pushed Parquet filters and only matching rows enter the join with
the facts. Joins are left to Spark's join selection and adaptive execution: the vendor dimension is
broadcast when its measured size is under the broadcast threshold; the fact-to-time join, both sides
of which grow with the trips, is a sort-merge join on ``trip_time_id`` with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import format_count, format_money, outside
from ..model import SAMPLE, Period
from .star import Star


def mean_of_totals(df: DataFrame, value: str, total_by: Sequence[str | Column],
                   mean_by: Sequence[str] = (), total: str = "total", mean: str = "mean") -> DataFrame:
    """Sum ``value`` per ``total_by`` group, then average those sums per ``mean_by`` group.

    Groups without rows do not count toward a mean (they are never zero-filled); a sum over only
    NULLs is NULL and is skipped by the mean. With no ``mean_by`` the result is one row, NULL when
    there are no groups. ``total_by`` must include ``mean_by``.
    """
    totals = df.groupBy(*total_by).agg(F.sum(value).alias(total))
    if not mean_by:
        return totals.agg(F.avg(total).alias(mean))
    return totals.groupBy(*mean_by).agg(F.avg(total).alias(mean))


def star_join(star: Star) -> DataFrame:
    """Each fact with its vendor and trip-time attributes; facts with NULL or unmatched keys drop out."""
    return (star.fact
            .join(star.dim_vendor, "vendor_id", "inner")
            .join(star.dim_trip_time, "trip_time_id", "inner")
            .select("fact_id", "vendor_id", "trip_time_id", "passenger_count", "total_amount",
                    "vendor_code", "vendor_name", "car_type", "pickup_datetime", "pickup_month",
                    "pickup_hour", "dropoff_datetime", "dropoff_month", "dropoff_hour"))


def fleet_trips(star: Star, car_type: str | None, period: Period | None) -> DataFrame:
    """Facts of one fleet (or all) with dropoff time, joined through both dimensions."""
    vendors = star.dim_vendor.select("vendor_id", "car_type")
    if car_type is not None:
        vendors = vendors.where(F.col("car_type") == car_type)
    times = star.times_in(period).select("trip_time_id", "dropoff_datetime")
    return (star.facts_in(period, car_type).select("vendor_id", "trip_time_id", "passenger_count", "total_amount")
            .join(vendors, "vendor_id", "inner")
            .join(times, "trip_time_id", "inner"))


def monthly_totals(star: Star, car_type: str | None = None, period: Period | None = None) -> DataFrame:
    """Trips and revenue per fleet and dropoff year and month (stray years included)."""
    trips = fleet_trips(star, car_type, period)
    return (trips.groupBy("car_type",
                          F.year("dropoff_datetime").alias("dropoff_year"),
                          F.month("dropoff_datetime").alias("dropoff_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))


def avg_monthly_revenue(star: Star, car_type: str, period: Period = SAMPLE, prefix: str = "R$ ",
                        formatted: bool = True) -> DataFrame:
    """Mean over months of the fleet's summed ``total_amount`` per dropoff month in ``period``.

    Negative amounts count; months without rows do not. The result is one row, formatted as
    ``<prefix>1,234.56`` (rounded half-up to cents), or NULL when nothing matches. Grouping is by
    dropoff year and month, so a period spanning years never merges two Januaries.
    """
    trips = fleet_trips(star, car_type, period)
    mean = mean_of_totals(trips, "total_amount",
                          [F.year("dropoff_datetime"), F.month("dropoff_datetime")], (),
                          mean="avg_monthly_total_amount")
    if not formatted:
        return mean
    return mean.select(format_money("avg_monthly_total_amount", prefix).alias("avg_monthly_total_amount"))


def _trip_times(star: Star, period: Period | None) -> DataFrame:
    times = star.times_in(period).select("trip_time_id", "dropoff_datetime", "dropoff_month",
                                          "dropoff_hour")
    return star.facts_in(period).select("trip_time_id", "passenger_count").join(times, "trip_time_id", "inner")


def hourly_passenger_totals(star: Star, period: Period = SAMPLE) -> DataFrame:
    """Passengers summed per dropoff hour over the whole period, printed as whole numbers by hour.

    All vendors and fleets count (the vendor dimension is not joined). An hour whose passenger
    counts are all NULL prints NULL. The figure is a period total, the mean of one total per hour.
    """
    trips = _trip_times(star, period)
    per_hour = mean_of_totals(trips, "passenger_count", ["dropoff_hour"], ["dropoff_hour"])
    return (per_hour.select("dropoff_hour", format_count("mean").alias("avg_hourly_passengers_count"))
            .orderBy("dropoff_hour"))


def hourly_passenger_figures(star: Star, period: Period = SAMPLE) -> DataFrame:
    """Trips, passengers and trips lacking a passenger count per dropoff month and hour."""
    trips = _trip_times(star, period)
    return (trips.groupBy("dropoff_month", "dropoff_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("passenger_count").alias("passengers"),
                 F.count_if(F.col("passenger_count").isNull()).cast("bigint").alias("null_passenger_trips")))


def daily_hourly_mean_passengers(star: Star, period: Period) -> DataFrame:
    """Mean over the days of ``period`` of passengers per (dropoff date, hour), per hour of day.

    A date-hour without trips, or whose counts are all NULL, is not a day of that hour's mean.
    """
    trips = _trip_times(star, period)
    totals = trips.groupBy(F.to_date("dropoff_datetime").alias("dropoff_date"), "dropoff_hour") \
        .agg(F.sum("passenger_count").alias("passengers"))
    return (totals.groupBy("dropoff_hour")
            .agg(F.count("passengers").alias("days"), F.avg("passengers").alias("mean_passengers"))
            .where(F.col("days") > 0))


def out_of_sample_audit(star: Star, after_month: int = 6) -> DataFrame:
    """Trip-time rows whose dropoff month is after ``after_month`` in any year, oldest first.

    This is the month-only audit: it misses the month ``after_month`` itself and the early months
    of other years. ``outside_period`` gives the true complement of a report period.
    """
    return star.dim_trip_time.where(F.col("dropoff_month") > after_month).orderBy("dropoff_datetime")


def outside_period(star: Star, period: Period = SAMPLE) -> DataFrame:
    """Trip-time rows whose dropoff lies outside ``period``, oldest first."""
    return star.dim_trip_time.where(outside("dropoff_datetime", period)).orderBy("dropoff_datetime")
