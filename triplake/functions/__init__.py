"""Column functions: surrogate keys, code decoding, calendar parts and report formatting."""

from .calendar import calendar_parts, in_months, month_index, outside, within, year_month
from .formatting import format_count, format_money
from .keys import short_key, surrogate_key
from .vendors import decode

__all__ = [
    "calendar_parts", "decode", "format_count", "format_money", "in_months", "month_index", "outside",
    "short_key", "surrogate_key", "within", "year_month",
]
