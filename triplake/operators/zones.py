"""Reports by taxi zone, and the overlap of late rows between monthly files.

Zone names join last, onto aggregated rows, so no trip is moved to meet the small lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import within
from ..model import Fleet, Period
from ..sources.folder import SOURCE_FILE, file_month, file_year
from .dedup import dedup

GROUP = ["hvfhs_license_num", "PULocationID", "pickup_hour"]


def with_zone_names(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``borough`` and ``zone`` of ``PULocationID``; NULL for codes the lookup lacks."""
    names = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"),
                         F.col("Zone").alias("zone"))
    return rows.join(names, "PULocationID", "left")


def pickups_by_zone_hour(tables: Sequence[tuple[DataFrame, Fleet]], zones: DataFrame, period: Period) -> DataFrame:
    """Trips, passengers and revenue per pickup zone and dropoff hour of trips dropped off in ``period``.

    Each table is deduplicated by its trip key. The survivor has the highest amount, then the most
    passengers, then the lowest zone. A busy zone is summed per task before the shuffle.
    """
    parts = []
    for rows, fleet in tables:
        trips = rows.where(within(fleet.dropoff, period)).select(
            *fleet.key, "total_amount", F.col("passenger_count").cast("bigint").alias("passenger_count"),
            (-F.col("PULocationID")).alias("_before"))
        kept = dedup(trips, fleet.key, ("total_amount", "passenger_count", "_before"))
        parts.append(kept.select((-F.col("_before")).alias("PULocationID"), F.hour(fleet.dropoff).alias("dropoff_hour"),
                                 "passenger_count", "total_amount"))
    totals = (reduce(DataFrame.unionByName, parts).groupBy("PULocationID", "dropoff_hour")
              .agg(F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"),
                   F.round(F.sum("total_amount"), 2).alias("revenue")))
    return with_zone_names(totals, zones).select("PULocationID", "borough", "zone", "dropoff_hour", "trips",
                                                 "passengers", "revenue")


def late_rows(raw: DataFrame, staging: DataFrame, fleet: Fleet) -> DataFrame:
    """Trips per monthly file, those picked up in the month before it, and those of them that the
    fleet's other table holds too, which refine and repair would both keep."""
    sides = [df.select(*fleet.key, SOURCE_FILE, F.lit(side).alias("_side")) for side, df in enumerate((raw, staging))]
    trips = sides[0].unionByName(sides[1]).distinct()
    same = Window.partitionBy(*fleet.key)
    months = file_year() * 12 + file_month() - F.year(fleet.pickup) * 12 - F.month(fleet.pickup)
    marked = trips.select(SOURCE_FILE, (F.coalesce(months, F.lit(0)) == 1).alias("_late"),
                          (F.min("_side").over(same) < F.max("_side").over(same)).alias("_both"), *fleet.key)
    per_trip = marked.distinct()
    return (per_trip.groupBy(F.lit(fleet.name).alias("car_type"), SOURCE_FILE)
            .agg(F.count("*").alias("trips"), F.count_if("_late").alias("late_trips"),
                 F.count_if(F.col("_late") & F.col("_both")).alias("kept_twice")))


def wait_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the seconds from request to pickup, per service, zone and hour.

    Waits are counted per distinct length first, so ranks run over few rows however busy a zone is.
    """
    distinct = trips.dropDuplicates([c for c in trips.columns if c != SOURCE_FILE])
    wait = (F.col("pickup_datetime") - F.col("request_datetime")).cast("interval second").cast("bigint")
    counts = (distinct.select("hvfhs_license_num", F.col("PULocationID").cast("bigint").alias("PULocationID"),
                              F.hour("pickup_datetime").alias("pickup_hour"), F.when(wait >= 0, wait).alias("wait"))
              .groupBy(*GROUP, "wait").agg(F.count("*").alias("n")))
    waits = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy(*GROUP)
    ranked = counts.withColumns({"upto": F.sum(waits).over(group.orderBy(F.asc_nulls_first("wait"))),
                                 "waits": F.sum(waits).over(group)})
    at = lambda part, whole: F.min(F.when(whole * F.col("upto") >= part * F.col("waits"), F.col("wait")))
    figures = ranked.groupBy(*GROUP).agg(
        F.sum("n").alias("trips"), F.max("waits").alias("waits"), at(1, 2).alias("median_wait"),
        at(9, 10).alias("p90_wait"))
    return with_zone_names(figures, zones).select("hvfhs_license_num", "PULocationID", "borough", "zone", "pickup_hour",
                                                  "trips", "waits", "median_wait", "p90_wait")


def street_trips(tables: Sequence[tuple[DataFrame, Fleet]], *more: str) -> DataFrame:
    """Distinct trips of the street-hail tables: fleet, vendor, both times and the columns ``more``.

    Repeats, reversals and trips delivered in two files are one trip; NULL vendors are one value.
    """
    parts = [rows.select(F.lit(fleet.name).alias("car_type"), F.col("VendorID").cast("bigint").alias("VendorID"),
                         F.col(fleet.pickup).alias("pickup_datetime"), F.col(fleet.dropoff).alias("dropoff_datetime"),
                         *(F.col(c).cast("bigint").alias(c) for c in more)) for rows, fleet in tables]
    return reduce(DataFrame.unionByName, parts).distinct()


def zone_flows(tables: Sequence[tuple[DataFrame, Fleet]], zones: DataFrame, period: Period) -> DataFrame:
    """Trips from zone to zone with a dropoff in ``period``, trips the opposite way, and the median duration.

    Both directions of a pair are counted in one group of zones in ascending order, so no flow is joined
    with its opposite. Durations are counted per distinct length first, so ranks run over few rows.
    """
    ends = ["PULocationID", "DOLocationID"]
    trips = street_trips([(rows.where(within(fleet.dropoff, period)), fleet) for rows, fleet in tables], *ends)
    seconds = (F.col("dropoff_datetime") - F.col("pickup_datetime")).cast("interval second").cast("bigint")
    counts = (trips.select(*ends, F.when(seconds > 0, seconds).alias("seconds"))
              .groupBy(*ends, "seconds").agg(F.count("*").alias("n")))
    timed, flow = F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(0), Window.partitionBy(*ends)
    ranked = counts.withColumns({"upto": F.sum(timed).over(flow.orderBy(F.asc_nulls_first("seconds"))),
                                 "timed": F.sum(timed).over(flow)})
    flows = ranked.groupBy(*ends).agg(
        F.sum("n").alias("trips"), F.min(F.when(2 * F.col("upto") >= F.col("timed"), F.col("seconds"))).alias("median_seconds"))
    pair = Window.partitionBy(F.least(*ends), F.greatest(*ends))
    both = F.sum("trips").over(pair)
    back = F.when(F.col(ends[0]) == F.col(ends[1]), F.col("trips")).otherwise(both - F.col("trips"))
    flows = flows.withColumn("return_trips", back)
    for column, name in zip(ends, ("pickup_zone", "dropoff_zone")):
        flows = flows.join(zones.select(F.col("LocationID").alias(column), F.col("Zone").alias(name)), column, "left")
    return flows.select(*ends, "pickup_zone", "dropoff_zone", "trips", "return_trips", "median_seconds")


def market_share(street: Sequence[tuple[DataFrame, Fleet]], hired: Sequence[tuple[DataFrame, Fleet]], zones: DataFrame,
                 period: Period) -> DataFrame:
    """Each fleet's trips and share of all trips per dropoff month and pickup borough.

    Of the street-hail fleets a trip is a distinct vendor, both times and pickup zone; of the hired ones a distinct
    row, whatever file it came in. Zones without a borough fall under one NULL borough.
    """
    def narrowed(rows: DataFrame, fleet: Fleet) -> DataFrame:
        return rows.select(F.lit(fleet.name).alias("car_type"), F.month(fleet.dropoff).alias("dropoff_month"),
                           F.col("PULocationID").cast("bigint").alias("PULocationID"))

    taxis = street_trips([(rows.where(within(fleet.dropoff, period)), fleet) for rows, fleet in street], "PULocationID")
    parts = [taxis.select("car_type", F.month("dropoff_datetime").alias("dropoff_month"), "PULocationID")]
    for rows, fleet in hired:
        rows = rows.where(within(fleet.dropoff, period))
        parts.append(narrowed(rows.dropDuplicates([c for c in rows.columns if c != SOURCE_FILE]), fleet))
    counts = reduce(DataFrame.unionByName, parts).groupBy("car_type", "dropoff_month", "PULocationID").agg(F.count("*").alias("n"))
    trips = (with_zone_names(counts, zones).groupBy("dropoff_month", "borough", "car_type").agg(F.sum("n").alias("trips")))
    whole = F.sum("trips").over(Window.partitionBy("dropoff_month", "borough"))
    return trips.withColumn("share", F.col("trips") / whole)
