"""Continuous refinement: raw files arriving in a folder become refined rows, each key once.

Every micro-batch is compared with the refined trips of the pickup months it touches, and trips not held
yet are appended there. So the refined rows themselves tell which keys are known: the stream keeps no state
of its own, however many keys there are, and a late row finds its key however old it is.

A batch that stopped midway runs again after a restart and adds only what is still missing: no row is
repeated or lost. One stream at a time may write to a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import year_month
from ..model import Fleet
from ..operators.dedup import TRIP_PREFERENCE, dedup
from ..operators.merge import null_safe_on
from ..plans.upsert import MONTH_PARTITION


def append_new_trips(fleet: Fleet, rows: DataFrame, refined: str) -> None:
    """Append the trips of ``rows`` whose key the folder ``refined``, partitioned by pickup month, lacks."""
    trips = dedup(rows.select(*fleet.refined_columns), fleet.key, TRIP_PREFERENCE)
    trips = trips.withColumn(MONTH_PARTITION, year_month(fleet.pickup))
    months = [row[0] for row in rows.select(year_month(fleet.pickup)).distinct().collect()]
    try:
        held = rows.sparkSession.read.parquet(refined)
    except AnalysisException:  # the first batch
        new = trips
    else:
        known = held.where(F.col(MONTH_PARTITION).isin(months)).select(*fleet.key)
        new = trips.join(known, null_safe_on(trips, known, fleet.key), "left_anti")
    new.write.mode("append").partitionBy(MONTH_PARTITION).parquet(refined)


def start_refine_stream(spark: SparkSession, fleet: Fleet, source: str, schema: T.StructType,
                        sink: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Start refining the files under ``source`` into Parquet files at ``sink``, partitioned by pickup month.

    ``schema`` is the declared schema of the arriving files, plus any partition columns of their folder
    layout. With ``available_now`` the query processes every file present at start in several batches and
    then stops; otherwise it keeps polling for new files.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = (rows.select(*fleet.refined_columns).writeStream
              .foreachBatch(lambda batch, _: append_new_trips(fleet, batch, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
