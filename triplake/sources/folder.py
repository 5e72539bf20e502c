"""Reading monthly ride-record files from a source folder.

A source folder holds one entry per fleet, ``<root>/<table>.parquet``: either a folder of the fleet's
monthly files ``<fleet>_tripdata_<YYYY>-<MM>.parquet`` or one Parquet dataset whose ``source_file``
column names the monthly file each row came in. Both layouts read as the same relation: rows plus
``source_file``. A period is then a ``source_file`` value, and selecting periods is a filter that the
Parquet reader evaluates (or, for a folder of files, a file-name filter on ``_metadata``).
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import Fleet

SOURCE_FILE = "source_file"
_FILE_RE = r"^([a-z]+)_tripdata_(\d{4})-(\d{2})\.parquet$"


def source_file_name(fleet: Fleet, year: int, month: int) -> str:
    """Name of the monthly file of ``fleet`` for ``year``-``month``."""
    return f"{fleet.file_prefix}{year:04d}-{month:02d}.parquet"


def parse_source_file(name: str) -> tuple[str, int, int] | None:
    """``(fleet, year, month)`` of a monthly file name, or None when it does not follow the pattern."""
    m = re.match(_FILE_RE, name or "")
    return (m.group(1), int(m.group(2)), int(m.group(3))) if m else None


def file_year(col: str = SOURCE_FILE):
    """Year of a monthly file name column, NULL when the name does not follow the pattern."""
    return F.regexp_extract(F.col(col), _FILE_RE, 2).try_cast("int")


def file_month(col: str = SOURCE_FILE):
    """Month of a monthly file name column, NULL when the name does not follow the pattern."""
    return F.regexp_extract(F.col(col), _FILE_RE, 3).try_cast("int")


def exclude_periods(df: DataFrame, fleet: Fleet, periods, col: str = SOURCE_FILE) -> DataFrame:
    """Rows of ``df`` whose monthly file is not one of the excluded (year, month) ``periods``.

    The test is on the file name, so on a folder read with ``_metadata.file_name`` or a dataset
    with ``source_file`` it is a plain column filter the reader can check per file or row group.
    """
    names = [source_file_name(fleet, y, m) for y, m in periods]
    return df.where(~F.col(col).isin(names)) if names else df


class SourceFolder:
    """The folder the monthly ride files arrive in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stored_columns: dict[str, list[str]] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def columns(self, table: str) -> list[str]:
        """Stored column names of ``table``, read from file footers once per source folder object."""
        if table not in self._stored_columns:
            self._stored_columns[table] = self.spark.read.parquet(self.path(table)).columns
        return self._stored_columns[table]

    def _has_source_column(self, table: str) -> bool:
        return SOURCE_FILE in self.columns(table)

    def schemas(self, table: str) -> list[tuple[T.StructType, list[str]]]:
        """The distinct schemas of a table's files, each with the paths that have it.

        A dataset with a ``source_file`` column has one schema. Of a folder of monthly files every
        footer is read, side by side, each in a task of its own.
        """
        if self._has_source_column(table):
            return [(self.spark.read.parquet(self.path(table)).schema, [self.path(table)])]
        paths = sorted(self.spark.read.parquet(self.path(table)).inputFiles())
        with ThreadPoolExecutor(16) as pool:
            found = list(pool.map(lambda path: self.spark.read.parquet(path).schema, paths))
        return [(schema, [p for p, s in zip(paths, found) if s == schema])
                for i, schema in enumerate(found) if schema not in found[:i]]

    def scan(self, table: str) -> DataFrame:
        """All rows of ``table`` with every stored column, plus ``source_file``.

        Where monthly files differ, a column absent from a file reads as NULL and numeric types widen.
        """
        if self._has_source_column(table):
            return self.spark.read.parquet(self.path(table))
        parts = [self.spark.read.schema(schema).parquet(*paths).withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
                 for schema, paths in self.schemas(table)]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def scan_declared(self, table: str, declared: T.StructType, with_source: bool = True) -> DataFrame:
        """All rows of ``table`` under a declared schema, in declared column order.

        Names match in any case, narrower integers widen, declared columns absent from the files read
        as NULL and undeclared file columns are dropped. With ``with_source`` the rows also carry
        ``source_file``.
        """
        if not with_source:
            return self.spark.read.schema(declared).parquet(self.path(table))
        if self._has_source_column(table):
            fields = declared.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)]
            return self.spark.read.schema(T.StructType(fields)).parquet(self.path(table))
        df = self.spark.read.schema(declared).parquet(self.path(table))
        return df.withColumn(SOURCE_FILE, F.col("_metadata.file_name"))

    def scan_files(self, table: str, declared: T.StructType, names: list[str]) -> DataFrame:
        """Rows of the given monthly files of ``table`` under a declared schema, with ``source_file``.

        A folder of files is read from exactly those files' paths; a dataset with a ``source_file``
        column is filtered on it, which the Parquet reader checks against row-group statistics.
        """
        if self._has_source_column(table):
            return self.scan_declared(table, declared).where(F.col(SOURCE_FILE).isin(list(names)))
        paths = [f"{self.path(table)}/{n}" for n in names]
        return (self.spark.read.schema(declared).parquet(*paths)
                .withColumn(SOURCE_FILE, F.col("_metadata.file_name")))

    def scan_file(self, table: str, name: str) -> DataFrame:
        """Rows of one monthly file of ``table`` with their stored types."""
        if self._has_source_column(table):
            return self.spark.read.parquet(self.path(table)).where(F.col(SOURCE_FILE) == name)
        return self.spark.read.parquet(f"{self.path(table)}/{name}").withColumn(SOURCE_FILE, F.lit(name))

    def files(self, table: str) -> list[str]:
        """Distinct monthly file names present for ``table``, at most one entry per file; none when
        the table is absent from the folder.

        For a folder of monthly files this is the reader's file listing, with no data read. For a
        dataset with a ``source_file`` column it is a distinct over that one column, combined per
        task before the shuffle.
        """
        try:
            df = self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return []
        if not self._has_source_column(table):
            return sorted({f.rstrip("/").rsplit("/", 1)[-1] for f in df.inputFiles()})
        rows = df.select(SOURCE_FILE).distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)
