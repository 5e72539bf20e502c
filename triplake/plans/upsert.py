"""Merging source periods into a refined table one period at a time.

The merge target is stored partitioned by the pickup month of each trip (``pickup_ym``, as
``yyyymm``). A period's rows can only meet stored keys with the same pickup time, so a merge reads
and rewrites just the pickup months the period touches (its own month, the month before for late
rows, and the odd stray date), never the whole table. Each merge stages its result in the run's
folder first, which cuts the lineage to the target's files, and then replaces the touched months
with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import Fleet
from ..operators.dedup import TRIP_PREFERENCE, dedup
from ..operators.merge import upsert
from ..sources.folder import SOURCE_FILE

MONTH_PARTITION = "pickup_ym"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def merge_period(spark: SparkSession, fleet: Fleet, rows: DataFrame, target: str, staging_root: str,
                 prefer: Sequence[str] | None = TRIP_PREFERENCE) -> None:
    """Merge one period's raw ``rows`` into the refined table at ``target`` by trip key.

    The period is projected to the refined columns and deduplicated by key first; a new key is
    inserted, a stored key is replaced in place, so merging the same period twice adds nothing.
    """
    month = F.date_format(fleet.pickup, "yyyyMM").cast("int")
    updates = dedup(rows.select(*fleet.refined_columns), fleet.key, prefer).withColumn(MONTH_PARTITION, month)
    if _exists(spark, target):
        # The pickup months this period touches: one row per month, from a partial aggregate.
        months = [r[0] for r in rows.select(month.alias("m")).distinct().collect()]
        touched = F.col(MONTH_PARTITION).isin([m for m in months if m is not None])
        if None in months:
            touched = touched | F.col(MONTH_PARTITION).isNull()
        stored = spark.read.parquet(target).where(touched)
        merged = upsert(stored, updates, fleet.key)
    else:
        merged = updates
    staged = f"{staging_root}/merge-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH_PARTITION).parquet(target))


def merge_periods(spark: SparkSession, fleet: Fleet, raw: DataFrame, target: str, staging_root: str,
                  files: Sequence[str] | None = None) -> DataFrame:
    """Merge ``raw`` into ``target`` one source file at a time, in file-date order.

    File names end in ``<YYYY>-<MM>.parquet``, so name order is date order. Returns the refined
    rows stored at ``target`` afterwards, without the partition column.
    """
    if files is None:
        files = sorted(r[0] for r in raw.select(SOURCE_FILE).distinct().collect())
    for name in files:
        merge_period(spark, fleet, raw.where(F.col(SOURCE_FILE) == name), target, staging_root)
    return spark.read.parquet(target).select(*fleet.refined_columns)
