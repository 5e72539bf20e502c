"""Casting rows to a destination schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_BOUNDS = {T.ByteType: 2 ** 7, T.ShortType: 2 ** 15, T.IntegerType: 2 ** 31, T.LongType: 2 ** 63}


def _strict_integral(c: Column, name: str, target: T.DataType) -> Column:
    """Truncate a floating value toward zero into ``target``, failing the job on NaN, infinity or
    a value outside the target's range, whatever the session's ANSI setting."""
    bound = float(_BOUNDS[type(target)])
    bad = F.isnan(c) | (c >= F.lit(bound)) | (c < F.lit(-bound))
    message = F.concat(F.lit(f"cannot cast {name} value "), c.cast("string"),
                       F.lit(f" to {target.simpleString()}"))
    return F.when(c.isNull(), F.lit(None).cast(target)).when(bad, F.raise_error(message).cast(target)) \
        .otherwise(c.cast(target))


def conform(df: DataFrame, target: T.StructType, strict: bool = True) -> DataFrame:
    """Select the target's columns from ``df``, each cast to the target type; drop all others.

    Names are matched in any case. A missing column fails with ``strict`` and reads as NULL otherwise.
    A floating value cast to an integer type truncates toward zero
    (1.9 gives 1). With ``strict`` a NaN, infinite or out-of-range value fails the job; otherwise it
    becomes NULL (``try_cast``). Values already of the target type pass unchanged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None and strict:
            raise ValueError(f"column {field.name} is missing")
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            cols.append(c.alias(field.name))
        elif strict and isinstance(src.dataType, _FRACTIONAL) and isinstance(field.dataType, _INTEGRAL):
            cols.append(_strict_integral(c, field.name, field.dataType).alias(field.name))
        elif strict:
            cols.append(c.cast(field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
