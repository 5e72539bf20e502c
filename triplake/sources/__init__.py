"""Sources and sinks: the source folder of monthly files and the layered lake."""

from .folder import SourceFolder, exclude_periods, file_month, file_year, parse_source_file, source_file_name
from .lake import RAW, REFINED, TRUSTED, Lake

__all__ = [
    "Lake", "RAW", "REFINED", "SourceFolder", "TRUSTED", "exclude_periods", "file_month", "file_year",
    "parse_source_file", "source_file_name",
]
