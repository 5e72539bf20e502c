"""Text formatting of report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_money(x: str | Column, prefix: str = "R$ ") -> Column:
    """``prefix`` then ``x`` rounded half-up to cents with comma thousands separators: ``R$ 1,234.50``.

    ``round`` comes first because it rounds half-up, while ``format_number`` alone rounds half-even.
    The prefix is only a label; no currency conversion happens. NULL stays NULL.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.concat(F.lit(prefix), F.format_number(F.round(x, 2), 2))


def format_count(x: str | Column) -> Column:
    """``x`` floored and printed with comma thousands separators and no decimals: ``1,234``."""
    x = F.col(x) if isinstance(x, str) else x
    return F.format_number(F.floor(x), 0)
