"""Calendar parts of zone-less timestamps and period predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import Period


def calendar_parts(prefix: str, ts: str) -> dict[str, Column]:
    """Month (1-12) and hour (0-23) of ``ts`` as ``<prefix>_month`` and ``<prefix>_hour``."""
    return {f"{prefix}_month": F.month(ts), f"{prefix}_hour": F.hour(ts)}


def _ts(value: dt.datetime) -> Column:
    # From text, so no session or Python time zone can shift the bound.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def within(ts: str | Column, period: Period) -> Column:
    """``ts`` lies in ``[period.start, period.end)``; written as a range so it pushes into the scan."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= _ts(period.start)) & (ts < _ts(period.end))


def outside(ts: str | Column, period: Period) -> Column:
    """``ts`` lies before ``period.start`` or at or after ``period.end``; NULL stays unknown."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts < _ts(period.start)) | (ts >= _ts(period.end))


def month_index(ts: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for comparing calendar months by subtraction."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts) * 12 + F.month(ts) - 1


def year_month(ts: str | Column) -> Column:
    """Calendar month of ``ts`` as the integer ``yyyymm``; 0 for NULL."""
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def in_months(column: str, period: Period) -> Column:
    """``column``, a ``year_month``, is one of the months that ``period`` touches."""
    last = period.end - dt.timedelta(microseconds=1)
    return F.col(column).between(period.start.year * 100 + period.start.month, last.year * 100 + last.month)
