"""Quartiles and interquartile fences of amounts per group.

Exact fences never sort a group's rows in one task: amounts are counted per distinct value (a
partial aggregate, so a group holding a third of all rows collapses map-side), an approximate sketch
narrows each quartile to a small band of values, and only the distinct values inside that band are
ranked. The per-group fences then join back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FENCE_FACTOR = 1.5
FEW_GROUPS = 100_000


def _fences(q1, q3):
    iqr = q3 - q1
    return {"lower_fence": q1 - F.lit(FENCE_FACTOR) * iqr, "upper_fence": q3 + F.lit(FENCE_FACTOR) * iqr}


def approx_quartiles(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median and q3 of ``value`` per group, with fences and the exact row count.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation before the
    shuffle); each reported quantile's rank is within ``n / accuracy`` of the exact one.
    """
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = (df.where(v.isNotNull()).groupBy(*by)
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
           .select(*by, "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                   F.col("_q")[2].alias("q3")))
    return out.withColumns(_fences(F.col("q1"), F.col("q3")))


def exact_fences(df: DataFrame, by: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact q1 and q3 per group and their fences.

    Over the ``n`` non-NULL values of a group, repeats included, q1 and q3 are the values at
    ascending ranks ``ceil(0.25 n)`` and ``ceil(0.75 n)`` counted from 1.

    No task sees a whole group: values are counted per distinct value (combined before the shuffle),
    an approximate sketch brackets each quartile between values whose ranks lie ``2n/accuracy``
    below and above it (the sketch's rank error is at most ``n/accuracy``), the values below each
    bracket are only counted, and the running count that pins the exact rank runs over the distinct
    values inside the brackets alone. The source is scanned twice, for the counts and the sketch.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*by, v.alias("_v"))
    counts = rows.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    eps = 2.0 / accuracy
    probes = [max(0.0, 0.25 - eps), min(1.0, 0.25 + eps), max(0.0, 0.75 - eps), min(1.0, 0.75 + eps)]
    sketch = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"),
                                   F.percentile_approx("_v", probes, accuracy).alias("_b"))
    sketch = sketch.select(*by, F.ceil(F.col("_n") * 0.25).alias("_k1"), F.ceil(F.col("_n") * 0.75).alias("_k3"),
                           *[F.col("_b")[i].alias(n) for i, n in enumerate(("_lo1", "_hi1", "_lo3", "_hi3"))])
    placed = counts.join(sketch, list(by), "inner").withColumns({
        "_in1": F.col("_v").between(F.col("_lo1"), F.col("_hi1")),
        "_in3": F.col("_v").between(F.col("_lo3"), F.col("_hi3")),
    })
    # Grouped with the rank targets too, so both uses of the sketch read the same columns and
    # Spark computes its shuffle once.
    keys = [*by, "_k1", "_k3"]
    below = placed.groupBy(*keys).agg(
        F.sum(F.when(F.col("_v") < F.col("_lo1"), F.col("_c")).otherwise(0)).alias("_below1"),
        F.sum(F.when(F.col("_v") < F.col("_lo3"), F.col("_c")).otherwise(0)).alias("_below3"))
    candidates = placed.where(F.col("_in1") | F.col("_in3")).join(below, keys, "inner")
    w = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumns({
        "_upto1": F.col("_below1") + F.sum(F.when(F.col("_in1"), F.col("_c")).otherwise(0)).over(w),
        "_upto3": F.col("_below3") + F.sum(F.when(F.col("_in3"), F.col("_c")).otherwise(0)).over(w),
    })
    quart = ranked.groupBy(*by).agg(
        F.max((F.col("_below1") >= F.col("_k1")) | (F.col("_below3") >= F.col("_k3"))).alias("_above"),
        F.min(F.when(F.col("_in1") & (F.col("_upto1") >= F.col("_k1")), F.col("_v"))).alias("q1"),
        F.min(F.when(F.col("_in3") & (F.col("_upto3") >= F.col("_k3")), F.col("_v"))).alias("q3"))
    missing = F.col("q1").isNull() | F.col("q3").isNull() | F.col("_above")
    checked = quart.withColumn(
        "q1", F.when(missing, F.raise_error(F.lit("quartile outside its sketch bracket")).cast("double"))
        .otherwise(F.col("q1"))).drop("_above")
    return checked.withColumns(_fences(F.col("q1"), F.col("q3")))


def outside_fences(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` lies strictly outside their group's exact fences, with the fences.

    The fences table has one row per group. The groups are counted first, and unless there are more than
    ``FEW_GROUPS`` the fences are sent to the rows, so that no row moves to the task of its group.
    """
    fences = exact_fences(df, by, value).select(*by, "lower_fence", "upper_fence")
    if df.select(*by).distinct().count() <= FEW_GROUPS:
        fences = F.broadcast(fences)
    v = F.col(value)
    return (df.join(fences, list(by), "inner")
            .where((v < F.col("lower_fence")) | (v > F.col("upper_fence"))))
