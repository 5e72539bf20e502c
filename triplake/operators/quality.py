"""Data-quality profiles of the ride tables.

Each profile is a single grouped aggregation per table (a partial aggregate before the shuffle, so a
file or key holding a third of all rows costs nothing extra), followed where needed by an
``unpivot`` of the one-row-per-group result into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import month_index
from ..sources.folder import SOURCE_FILE, file_month, file_year


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(df: DataFrame, table_name: str, by: str = SOURCE_FILE) -> DataFrame:
    """Rows and NULLs of every column per ``by`` value: ``(table_name, by, column_name, rows, nulls)``.

    NaN is a value and empty text is a value; only NULL counts.
    """
    cols = [c for c in df.columns if c != by]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(by).agg(*aggs)
    long = wide.unpivot([by, "_rows"], [f"_n{i}" for i in range(len(cols))], "_col", "nulls")
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"_n{i}"), F.lit(c))])
    return long.select(F.lit(table_name).alias("table_name"), F.col(by).alias(by),
                       names[F.col("_col")].alias("column_name"),
                       F.col("_rows").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"))


def duplicate_profile(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """What deduplication by ``keys`` removes from one table.

    ``rows``; ``distinct_rows`` over all columns and ``distinct_keys``, NULL equal to NULL;
    ``removed = rows - distinct_keys``. Three chained aggregations and no join: distinct rows
    (carrying their multiplicity), then keys of those rows, then one global row.
    """
    cols = [f"`{c}`" for c in df.columns]
    by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = by_row.groupBy(*[f"`{k}`" for k in keys]).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    total = by_key.agg(F.sum("_rows").alias("rows"), F.sum("_distinct_rows").alias("distinct_rows"),
                       F.count(F.lit(1)).alias("distinct_keys"))
    return total.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("removed"))


def reversal_pairs(df: DataFrame, match: Sequence[str], amount: str = "total_amount") -> DataFrame:
    """Charges and their reversals: rows equal on ``match`` (NULL equal to NULL) whose amounts are
    ``x`` and ``-x`` for some ``x > 0``. One row per match tuple and ``x`` having both, with counts.
    """
    a = F.col(amount)
    grouped = (df.where(a.isNotNull() & (a != 0))
               .groupBy(*match, F.abs(a).alias("amount"))
               .agg(F.count_if(a > 0).cast("bigint").alias("charges"),
                    F.count_if(a < 0).cast("bigint").alias("reversals")))
    return grouped.where((F.col("charges") > 0) & (F.col("reversals") > 0))


def period_classes(pickup: str | Column, dropoff: str | Column, file_col: str = SOURCE_FILE) -> dict:
    """Columns classing a row by how its pickup month relates to its file's month."""
    file_idx = file_year(file_col) * 12 + file_month(file_col) - 1
    diff = month_index(pickup) - file_idx
    return {
        "in_month": diff == 0,
        "previous_month": diff == -1,
        "earlier": diff < -1,
        "later": diff > 0,
        "dropoff_before_pickup": (F.col(dropoff) if isinstance(dropoff, str) else dropoff)
        < (F.col(pickup) if isinstance(pickup, str) else pickup),
    }


def out_of_period_profile(df: DataFrame, table_name: str, pickup: str, dropoff: str) -> DataFrame:
    """Per source file: rows by pickup month relative to the file's month, and reversed trips."""
    classes = period_classes(pickup, dropoff)
    return (df.groupBy(SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(cond).cast("bigint").alias(name) for name, cond in classes.items()])
            .select(F.lit(table_name).alias("table_name"), SOURCE_FILE, "rows", *classes))


STRAY_DATE, NEGATIVE_DURATION = "stray_date", "negative_duration"


def screen_periods(df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Add ``reason``: ``stray_date`` when the pickup lies outside its file's month and the month
    before it (which holds late rows), else ``negative_duration`` when the dropoff precedes the
    pickup, else NULL (clean). A pickup that is NULL, or a file name without a month, is stray.
    """
    diff = month_index(pickup) - (file_year() * 12 + file_month() - 1)
    in_window = diff.between(-1, 0)
    reason = (F.when(in_window.isNull() | ~in_window, F.lit(STRAY_DATE))
              .when(F.col(dropoff) < F.col(pickup), F.lit(NEGATIVE_DURATION)))
    return df.withColumn("reason", reason)


_LONG_BOUND = float(2 ** 63)


def cast_outcomes(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """For each floating column, how its values fare under a cast to BIGINT.

    ``nulls``; ``not_finite`` (NaN or infinite, rejected by a strict cast); ``out_of_range``
    (finite, outside BIGINT); ``fractional`` (truncated by the cast); ``whole`` (kept exactly).
    The five counts add up to ``rows``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        not_finite = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
        out_of_range = ~not_finite & ((x >= F.lit(_LONG_BOUND)) | (x < F.lit(-_LONG_BOUND)))
        fractional = ~not_finite & ~out_of_range & (x != F.floor(x))
        whole = ~not_finite & ~out_of_range & (x == F.floor(x))
        for name, cond in (("nulls", x.isNull()), ("not_finite", not_finite),
                           ("out_of_range", out_of_range), ("fractional", fractional), ("whole", whole)):
            aggs.append(F.count_if(cond).cast("bigint").alias(f"{name}{i}"))
    wide = df.agg(*aggs)
    names = ("nulls", "not_finite", "out_of_range", "fractional", "whole")
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{n}{i}").alias(n) for n in names])
        for i, c in enumerate(columns)])
    return (wide.select(F.col("_rows").alias("rows"), F.explode(per_column).alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name", "rows",
                    *[f"_c.{n}" for n in names]))


def floating_declared_integral(stored: T.StructType, declared: T.StructType) -> list[str]:
    """Columns stored as floating point but declared with an integer type, in stored order."""
    decl = {f.name.lower(): f.dataType for f in declared.fields}
    out = []
    for f in stored.fields:
        d = decl.get(f.name.lower())
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)) and isinstance(
                d, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out.append(f.name)
    return out


def schema_drift(stored: T.StructType, declared: T.StructType) -> list[tuple]:
    """``(column_name, declared_type, stored_type)`` for every column whose types differ, that is
    declared but absent, or stored but undeclared. Names match in any case; the declared spelling
    is reported when there is one. Types are SQL type names."""
    stored_by = {f.name.lower(): f for f in stored.fields}
    declared_names = {f.name.lower() for f in declared.fields}
    out = []
    for f in declared.fields:
        s = stored_by.get(f.name.lower())
        if s is None:
            out.append((f.name, f.dataType.simpleString(), None))
        elif s.dataType != f.dataType:
            out.append((f.name, f.dataType.simpleString(), s.dataType.simpleString()))
    for f in stored.fields:
        if f.name.lower() not in declared_names:
            out.append((f.name, None, f.dataType.simpleString()))
    return out


SCHEMA_DRIFT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("declared_type", T.StringType()), T.StructField("stored_type", T.StringType()),
])


def schema_drift_frame(spark: SparkSession, tables: Sequence[tuple[str, Sequence[T.StructType], T.StructType]]) -> DataFrame:
    """Schema drift of several tables as one DataFrame; input is ``(table_name, stored, declared)``.

    ``stored`` has the schemas of a table's files. Only schemas are compared, so the result has one
    row per drifted column and stored type. A column counts as absent when no file has it.
    """
    rows = []
    for name, stored, declared in tables:
        present = {f.name.lower() for schema in stored for f in schema.fields}
        drift = dict.fromkeys(r for schema in stored for r in schema_drift(schema, declared))
        rows += [(name, *r) for r in drift if r[2] is not None or r[0].lower() not in present]
    return spark.createDataFrame(rows, SCHEMA_DRIFT)


def normalised_code(col: str | Column) -> Column:
    """A base or licence code with surrounding white space removed and letters upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def base_activity(df: DataFrame, base: str, affiliated: str, shared_flag: str) -> DataFrame:
    """Trips per normalised dispatching base and source file, with shared rides and affiliation.

    ``affiliation_missing`` counts trips without an affiliated base; ``affiliation_differs`` those
    whose normalised affiliated base is another base. One grouped aggregation, combined per task
    before the shuffle, so a base holding a large share of all trips costs no single task more.
    """
    b = normalised_code(base)
    a = normalised_code(affiliated)
    return (df.groupBy(b.alias("base"), SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col(shared_flag) == 1).cast("bigint").alias("shared_rides"),
                 F.count_if(F.col(affiliated).isNull()).cast("bigint").alias("affiliation_missing"),
                 F.count_if(a != b).cast("bigint").alias("affiliation_differs")))


def duration_drift(df: DataFrame, by: Sequence[str], start: str, end: str, recorded: str,
                   tolerance_seconds: int = 0) -> DataFrame:
    """Trips per group whose recorded duration differs from ``end - start`` by more than the tolerance.

    Durations are whole seconds between the zone-less timestamps. Trips missing a time or the
    recorded duration are counted apart.
    """
    # Subtracted as zone-less times: clock changes of the session's time zone play no part.
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("bigint")
    gap = F.abs(F.col(recorded) - seconds)
    unknown = F.col(recorded).isNull() | F.col(start).isNull() | F.col(end).isNull()
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(unknown).cast("bigint").alias("unknown"),
                 F.count_if(~unknown & (gap > tolerance_seconds)).cast("bigint").alias("differs"),
                 F.max(F.when(~unknown, gap)).alias("max_gap_seconds")))
