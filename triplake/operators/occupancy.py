"""How many trips are under way at once.

A trip adds one at its pickup and takes one away at its dropoff. The running total of these steps, in time
order, is the number under way. No task orders a whole fleet: steps are summed per moment first, then ordered
within blocks of one day, and each day starts from the total that all days before it leave, which is a running
total over one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import within
from ..model import Period


def daily_peaks(trips: DataFrame, period: Period, by: str = "car_type", start: str = "pickup_datetime",
                end: str = "dropoff_datetime") -> DataFrame:
    """The most trips of a group under way at one moment of each day in ``period``, and the first such moment.

    A trip is under way from its start up to, but not including, its end; one that ends no later than it
    starts never is. Days on which none was under way are left out.
    """
    ridden = trips.where(F.col(start) < F.col(end))
    steps = (ridden.select(by, F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                                                 F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy(by, "s.at").agg(F.sum("s.step").alias("step"))
             .withColumn("day", F.to_date("at")))
    # Every day of the period gets a step of 0 at midnight, where trips of the day before may still be under way.
    days = F.explode(F.sequence(F.lit(period.start.date()), F.date_sub(F.lit(period.end.date()), 1)))
    midnights = (trips.select(by).distinct().select(by, days.alias("day"))
                 .select(by, F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("step"), "day"))
    before = Window.partitionBy(by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy(by, "day").agg(F.sum("step").alias("left"))
               .unionByName(midnights.select(by, "day", F.lit(0).cast("bigint").alias("left")))
               .groupBy(by, "day").agg(F.sum("left").alias("left"))
               .select(by, "day", F.coalesce(F.sum("left").over(before), F.lit(0)).alias("carried")))
    moments = steps.where(within("at", period)).unionByName(midnights).groupBy(by, "day", "at").agg(F.sum("step").alias("step"))
    upto = Window.partitionBy(by, "day").orderBy("at")
    running = (moments.withColumn("so_far", F.sum("step").over(upto)).join(carried, [by, "day"])
               .select(by, "day", "at", (F.col("carried") + F.col("so_far")).alias("trips")))
    # The largest number, and of its moments the first: the one that lies furthest before any later time.
    return (running.groupBy(by, "day")
            .agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"))
            .where(F.col("peak_trips") > 0))
