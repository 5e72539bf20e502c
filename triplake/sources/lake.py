"""The layered lake: raw, refined and trusted tables registered in the session catalog.

Each layer is a catalog database ``<prefix>_<layer>``; each table is an external Parquet table at
``<root>/<layer>/<table>``. Jobs read tables by name and write through the catalog, so a stage only
ever sees what an earlier stage stored.

* Raw tables are partitioned by source period (``source_year``, ``source_month``). Landing a period
  replaces that period's partition only (dynamic partition overwrite), so reruns neither double nor
  lose periods, and periods outside a run are untouched.
* Facts are partitioned by fleet and dropoff month, trip times by dropoff month, so that loads and reports
  read only the months they are about. Other refined and trusted tables are unpartitioned.
* ``overwrite`` and ``replace_partitions`` write new rows to a folder beside the old ones and then point the
  catalog there. A write that stops midway leaves the old rows readable, and queries that began before
  keep their files. The folders replaced are listed in ``Lake.replaced``; clearing them is up to whoever
  knows that no query reads them any more.
* ``append`` adds rows where the table lies.

Concurrent writers to one table are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import (DIM_TRIP_TIME, DIM_VENDOR, FACT_PARTITIONS, FACT_TRIP, FLEETS, PERIOD_COLUMNS, TIME_PARTITIONS,
                     Fleet)

RAW, REFINED, TRUSTED = "raw", "refined", "trusted"
LAYERS = (RAW, REFINED, TRUSTED)
#: How tables are stored. zstd halves hexadecimal keys, which the default leaves as they are, and the newer
#: encodings keep lengths and times as differences.
STORAGE = {"compression": "zstd", "parquet.writer.version": "v2"}
TOGETHER = "together"
#: Columns of each star table, and those it is partitioned by.
STAR_TABLES = {"dim_vendor": (DIM_VENDOR, ()), "dim_trip_time": (DIM_TRIP_TIME, TIME_PARTITIONS),
               "fact_trip": (FACT_TRIP, FACT_PARTITIONS)}


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def placed(rows: DataFrame, by: Sequence[str], finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows of a partition together, large partitions in several tasks; ``finish`` works on the rows after they have moved.

    A column named ``TOGETHER`` says which rows of a partition ``finish`` needs in one task.
    """
    rows = rows.hint("rebalance", *map(F.col, by), *(c for c in rows.columns if c == TOGETHER)) if by else rows
    return finish(rows) if finish else rows


class Lake:
    """A lake rooted at ``root`` whose tables live in catalog databases named ``<prefix>_<layer>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix or f"lake_{uuid.uuid4().hex[:10]}"
        self.replaced: list[str] = []

    # -- names and locations -------------------------------------------------------------------

    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}_{layer}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        """The table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name(layer, table))

    def stored(self, layer: str, table: str) -> bool:
        """Data files of the table exist at its location, registered or not."""
        try:
            self.spark.read.parquet(self.location(layer, table)).schema
            return True
        except AnalysisException:
            return False

    # -- registration ----------------------------------------------------------------------------

    def _database(self, layer: str) -> None:
        """The layer's catalog database. Its own folder stays empty, as tables have theirs elsewhere."""
        database = f"{self.prefix}_{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog/{database}'")

    def drop(self) -> None:
        """Remove the lake's databases from the catalog. The tables' files stay where they are."""
        for layer in LAYERS:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.prefix}_{layer} CASCADE")

    def _create(self, layer: str, table: str, schema: T.StructType, location: str,
                partitioned: bool = False, comment: str | None = None,
                partition_by: Sequence[str | T.StructField] | None = None) -> None:
        partition_by = PERIOD_COLUMNS if partitioned and partition_by is None else partition_by or ()
        added = [c if isinstance(c, T.StructField) else T.StructField(c, T.IntegerType(), True) for c in partition_by]
        cols = T.StructType(schema.fields + added)
        parts = f" PARTITIONED BY ({', '.join(f.name for f in added)})" if added else ""
        note = f" COMMENT '{comment}'" if comment else ""
        options = ", ".join(f"'{key}' '{value}'" for key, value in STORAGE.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({_columns_ddl(cols)}) "
            f"USING parquet OPTIONS ({options}){parts} LOCATION '{location}'{note}"
        )

    def register(self, fleets: tuple[Fleet, ...] | None = None) -> None:
        """Create the layer databases and every table, if missing. Safe to repeat.

        Raw tables are declared for all ``fleets`` (default: every fleet), refined tables for the
        street-hail fleets among them, and the three star tables in trusted.
        """
        fleets = tuple(FLEETS.values()) if fleets is None else fleets
        for layer in LAYERS:
            self._database(layer)
        for f in fleets:
            self._create(RAW, f.raw_table, f.raw_schema, self.location(RAW, f.raw_table),
                         partitioned=True, comment=f"raw {f.name} trips, one partition per source month")
            if f.refined:
                self._create(REFINED, f.raw_table, f.refined_schema, self.location(REFINED, f.raw_table),
                             comment=f"{f.name} trips, one row per vendor and trip times")
        for table, (schema, partitions) in STAR_TABLES.items():
            self._create(TRUSTED, table, schema, self.location(TRUSTED, table), partition_by=partitions)
        for f in fleets:
            self.recover(f)

    def register_source(self, fleet: Fleet, location: str) -> None:
        """Expose existing monthly files at ``location`` as the raw table of ``fleet``, unpartitioned.

        The declared raw schema is applied on read; the files stay where they are.
        """
        self._database(RAW)
        self._create(RAW, fleet.raw_table, fleet.raw_schema, location)

    def declare(self, layer: str, table: str, schema: T.StructType) -> None:
        """Create an empty table without partitions, if missing."""
        self._database(layer)
        self._create(layer, table, schema, self.location(layer, table))

    def register_partitioned(self, layer: str, table: str, schema: T.StructType, partition_by: tuple[str, ...],
                             location: str | None = None) -> None:
        """Expose a folder partitioned by integer ``partition_by`` columns as a table; safe to repeat."""
        self._database(layer)
        name = self.name(layer, table)
        self._create(layer, table, schema, location or self.location(layer, table), partition_by=partition_by)
        if self.stored(layer, table):
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def recover(self, fleet: Fleet) -> None:
        """Make partitions written to the raw folder of ``fleet`` visible through the catalog."""
        name = self.name(RAW, fleet.raw_table)
        if not self.spark.catalog.tableExists(name):
            return
        partitioned = any(c.isPartition for c in self.spark.catalog.listColumns(name))
        if partitioned and self.stored(RAW, fleet.raw_table):
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    # -- reads -----------------------------------------------------------------------------------

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def star_table(self, table: str) -> DataFrame:
        """A star table without the columns that only partition it."""
        return self.table(TRUSTED, table).select(*STAR_TABLES[table][0].fieldNames())

    def raw(self, fleet: Fleet) -> DataFrame:
        return self.table(RAW, fleet.raw_table)

    def refined(self, fleet: Fleet) -> DataFrame:
        return self.table(REFINED, fleet.raw_table)

    # -- writes ----------------------------------------------------------------------------------

    def write_periods(self, fleet: Fleet, rows: DataFrame, periods: Sequence[tuple[int, int]] = ()) -> None:
        """Store ``rows`` (declared raw columns plus the period columns) into the raw table.

        Only the periods present in ``rows`` are replaced, whole; other periods are untouched. Of
        ``periods``, those stored before that have no rows any more are emptied.
        """
        cols = [f.name for f in fleet.raw_schema.fields]
        location = self.location(RAW, fleet.raw_table)
        emptied = set()
        if periods and self.stored(RAW, fleet.raw_table):
            found = {tuple(r) for r in rows.select(*PERIOD_COLUMNS).distinct().collect()}
            before = self.spark.read.parquet(location).select(*PERIOD_COLUMNS).distinct().collect()
            emptied = ({tuple(r) for r in before} & set(periods)) - found
        (rows.select(*cols, *PERIOD_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PERIOD_COLUMNS)
         .parquet(location))
        for period in sorted(emptied):
            folder = "/".join(f"{c}={v}" for c, v in zip(PERIOD_COLUMNS, period))
            rows.select(*cols).limit(0).write.mode("overwrite").parquet(f"{location}/{folder}")
        self.recover(fleet)

    def _partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition]

    def _for_table(self, name: str, df: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The table's columns of ``df``, or of what ``finish`` makes of it once rows of a partition lie together."""
        columns = self.spark.table(name).columns
        df = df if finish else df.select(*columns)
        return placed(df, self._partition_columns(name), finish).select(*columns)

    def _location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def _written_beside(self, layer: str, table: str, df: DataFrame, finish: Callable | None = None,
                        kept: DataFrame | None = None) -> str:
        """The folder of a new version of the table's rows, or of some of its partitions."""
        name, folder = self.name(layer, table), f"{self.location(layer, table)}-{uuid.uuid4().hex[:12]}"
        parts = [self._for_table(name, df, finish)]
        if kept is not None:
            parts.append(kept.select(*self.spark.table(name).columns))
        for rows in parts:
            rows.write.mode("append").partitionBy(*self._partition_columns(name)).options(**STORAGE).parquet(folder)
        return folder

    def _point_partitions(self, name: str, folder: str, found: list[Row]) -> None:
        """Let the catalog read the ``found`` partitions from ``folder``: new ones at once, others one by one."""
        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        new = []
        for row in found:
            values = row.asDict().items()
            path = "/".join(f"{c}={v}" for c, v in values)
            spec = f"PARTITION ({', '.join(f'{c}={v!r}' for c, v in values)})"
            if path in known:
                self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{folder}/{path}'")
            else:
                new.append(f"{spec} LOCATION '{folder}/{path}'")
        if new:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(new)}")

    def replace_partitions(self, layer: str, table: str, df: DataFrame, found: list[Row] | None = None,
                           finish: Callable | None = None, kept: DataFrame | None = None) -> list[Row]:
        """Replace the partitions that ``df`` has rows of, each whole and at once, and return them.

        A caller that knows these partitions can pass them as ``found``, which saves looking. Rows of theirs
        that stay are passed as ``kept``: they lie together already and are written by the tasks that read them.
        """
        name, folder = self.name(layer, table), self._written_beside(layer, table, df, finish, kept)
        if found is None:
            found = self.spark.read.parquet(folder).select(*self._partition_columns(name)).distinct().collect()
        self._point_partitions(name, folder, found)
        self.spark.catalog.refreshTable(name)
        return found

    def save(self, layer: str, table: str, df: DataFrame) -> None:
        """Store ``df`` as a new external table at the lake location, replacing one of that name."""
        self._database(layer)
        (df.write.mode("overwrite").option("path", self.location(layer, table)).format("parquet")
         .saveAsTable(self.name(layer, table)))

    def overwrite(self, layer: str, table: str, df: DataFrame, finish: Callable | None = None) -> None:
        """Replace all rows of a table with ``df`` (matched to the table's columns by name).

        A table without partitions changes at once, others partition by partition.
        """
        name = self.name(layer, table)
        by = self._partition_columns(name)
        if by:
            known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
            found = self.replace_partitions(layer, table, df, finish=finish)
            kept = {"/".join(f"{c}={v}" for c, v in row.asDict().items()) for row in found}
            gone = [", ".join(f"{c}='{v}'" for c, v in (part.split("=", 1) for part in path.split("/")))
                    for path in sorted(known - kept)]
            if gone:
                self.spark.sql(f"ALTER TABLE {name} DROP {', '.join(f'PARTITION ({spec})' for spec in gone)}")
        else:
            folder, old = self._written_beside(layer, table, df, finish), self._location(name)
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            self.replaced.append(old)
        self.spark.catalog.refreshTable(name)

    def append(self, layer: str, table: str, df: DataFrame, finish: Callable | None = None) -> None:
        """Add the rows of ``df`` to a table without looking at the rows already stored."""
        name = self.name(layer, table)
        self._for_table(name, df, finish).write.insertInto(name)
        self.spark.catalog.refreshTable(name)

    def counts(self) -> DataFrame:
        """Row counts of every stored table: ``(layer, table_name, rows)``."""
        frames = []
        for layer in LAYERS:
            db = f"{self.prefix}_{layer}"
            if not self.spark.catalog.databaseExists(db):
                continue
            for t in self.spark.catalog.listTables(db):
                if t.isTemporary:  # temporary views are listed with every database
                    continue
                frames.append(self.spark.sql(
                    f"SELECT '{layer}' AS layer, '{t.name}' AS table_name, COUNT(*) AS rows "
                    f"FROM {db}.{t.name}"))
        if not frames:
            return self.spark.createDataFrame([], "layer STRING, table_name STRING, rows BIGINT")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
