"""Decoding of coded attributes into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: str | Column, mapping: dict, default: str) -> Column:
    """Map a code to its label through a literal map; unknown codes and NULL give ``default``.

    A literal map keeps the lookup a single JVM-side expression inside whole-stage codegen, however
    many codes the mapping holds.
    """
    code = F.col(code) if isinstance(code, str) else code
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast("bigint"), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code.cast("bigint")), F.lit(default))
