"""Hashed surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_key(*keys: str) -> Column:
    """128 bits that stand for the keys where these are only compared, a quarter of one key's text.

    A single NULL key gives NULL. Of several keys, NULL counts as a value of its own.
    """
    if len(keys) == 1:
        return F.unhex(F.md5(keys[0]))
    return F.unhex(F.md5(F.concat_ws(",", *(F.coalesce(F.col(k), F.lit("null")) for k in keys))))


def surrogate_key(*cols: str | Column) -> Column:
    """Lowercase-hex SHA-256 of the inputs' text, concatenated in order with no separator.

    Each input is cast to string with Spark's own rules: timestamps print as ``yyyy-MM-dd HH:mm:ss``
    plus a fraction only when it is nonzero, doubles as their shortest round-trip decimal. ``concat``
    propagates NULL, so any NULL input gives a NULL key; callers must not assume keys are non-NULL.
    Because there is no separator, different inputs can share a key (amount 10.1 with 12 passengers
    hashes like 10.11 with 2); keep that in mind before treating a key as unique.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.concat(*parts), 256)
