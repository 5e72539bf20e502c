"""Publishing the star as one version: facts and both dimensions change together.

Each load writes its three tables into a catalog database of its own. Only when all are written does the view
``star_version`` name that database, in one catalog change. Readers look there first, so they always find
three tables of one load. A load that stops before that leaves the last star standing, and the next load
removes what it left. Versions published before stay until ``StarVersions.drop_old``, as queries may still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import DIM_TRIP_TIME, FACT_PARTITIONS, FACT_TRIP, TIME_PARTITIONS
from ..operators.star import Star, dim_vendor, is_held, key_counts
from ..sources.lake import STORAGE, TRUSTED, Lake, placed
from .concurrent import run_all
from .pipeline import facts_to_store, sent_if_small, times_to_store


class StarVersions:
    """The published star of a lake, and the versions that this object wrote."""

    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark
        self.pointer = lake.name(TRUSTED, "star_version")
        self.unpublished: list[str] = []
        self.old: list[str] = []

    def _drop(self, databases: list[str]) -> None:
        while databases:
            self.spark.sql(f"DROP DATABASE IF EXISTS {databases[-1]} CASCADE")
            databases.pop()

    def load(self, trips: DataFrame) -> None:
        """Replace the star by that of the harmonised ``trips``."""
        self._drop(self.unpublished)
        version = f"{self.lake.prefix}_star_{uuid.uuid4().hex[:10]}"
        self.spark.sql(f"CREATE DATABASE {version} LOCATION '{self.lake.root}/star/{version}'")
        self.unpublished.append(version)

        def write(table: str, partitions: tuple, rows: DataFrame, finish: Callable | None = None) -> None:
            by = [field.name for field in partitions]
            placed(rows, by, finish).write.partitionBy(*by).format("parquet").options(**STORAGE).saveAsTable(f"{version}.{table}")

        run_all([lambda: write("dim_vendor", (), dim_vendor(trips)),
                 lambda: write("dim_trip_time", TIME_PARTITIONS, *times_to_store(trips)),
                 lambda: write("fact_trip", FACT_PARTITIONS, *facts_to_store(trips))])
        before = self.published()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.pointer} AS SELECT '{version}' AS version")
        self.unpublished.remove(version)
        if before:
            self.old.append(before)

    def published(self) -> str | None:
        """The database of the version that readers find; none before the first load."""
        return self.spark.table(self.pointer).first()[0] if self.spark.catalog.tableExists(self.pointer) else None

    def star(self) -> Star:
        """The published star."""
        facts_, times = (self.spark.table(f"{self.published()}.{table}") for table in ("fact_trip", "dim_trip_time"))
        return Star(fact=facts_.select(*FACT_TRIP.fieldNames()),
                    dim_vendor=sent_if_small(self.spark.table(f"{self.published()}.dim_vendor")),
                    dim_trip_time=times.select(*DIM_TRIP_TIME.fieldNames()), stored_facts=facts_, stored_times=times)

    def drop_old(self) -> None:
        """Remove the versions that this object replaced, once no query reads them any more."""
        self._drop(self.old)


NAMES = ["table_name", "rows", "unmatched"]


def total(of: str | Column) -> Column:
    return F.coalesce(F.sum(of), F.lit(0)).cast("long")


def matched_counts(star: Star) -> DataFrame:
    """``table_name``, ``rows`` and ``unmatched`` of each star table.

    Unmatched facts have a key without a dimension row, NULL vendors aside. Unmatched dimension rows have
    a key that no fact carries.
    """
    vendors = star.dim_vendor.select("vendor_id", F.lit(1).alias("known"))
    no_vendor = (F.col("vendor_id").isNotNull() & F.col("known").isNull()).cast("long").alias("no_vendor")
    facts = star.fact.join(vendors, "vendor_id", "left").select("trip_time_id", no_vendor)
    unused = F.when(F.col("key").isNotNull() & (F.col("facts") == 0), F.col("held"))
    times = key_counts(facts, star.dim_trip_time, "trip_time_id", "no_vendor").agg(
        total("facts"), total(F.when(is_held(), F.col("no_vendor")).otherwise(F.col("facts"))), total("held"), total(unused))
    codes = key_counts(star.fact, star.dim_vendor, "vendor_id").agg(total("held"), total(unused))
    return (times.toDF("facts", "lost", "times", "unused")
            .select(F.expr("stack(2, 'fact_trip', facts, lost, 'dim_trip_time', times, unused)").alias(*NAMES))
            .unionByName(codes.toDF(*NAMES[1:]).select(F.lit("dim_vendor").alias(NAMES[0]), *NAMES[1:])))
