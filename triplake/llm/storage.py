"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_dir


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read from there.

    Like a checkpoint this cuts the lineage and survives lost executors, but it works the rows out only
    once, and later steps read only the columns they need.
    """
    path = work_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
