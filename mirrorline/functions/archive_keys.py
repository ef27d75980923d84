"""Column expressions for archive keys such as ``pub/<market>/.../daily/.../<symbol>-1m-2024-07-01.zip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, overlay, regexp_extract, when

from mirrorline.functions.text import drop_last_chars
from mirrorline.functions.urls import ARCHIVE_SUFFIX


def extract_market(key: Column) -> Column:
    """Extract the market segment between the first two slashes, or an empty string if absent."""
    return regexp_extract(key, r"\A[^/]*/([^/]*)/", 1)


def extract_period(file_name: Column) -> Column:
    """Extract the day or month from a ``SYMBOL-TAG-YYYY-MM[-DD].zip`` file name, or an empty string if no match."""
    return regexp_extract(file_name, r"\A[^-]+-[^-]+-(\d{4}-\d\d(?:-\d\d)?)\.zip\z", 1)


def extract_date(path: Column) -> Column:
    """Extract the date from a path ending in ``-YYYY-MM-DD.zip``, or null if missing or invalid."""
    return regexp_extract(path, r"-(\d{4}-\d\d-\d\d)\.zip\z", 1).try_cast("date")


def to_monthly_path(daily_path: Column) -> Column:
    """Convert a daily archive key or path to its monthly equivalent, or null if it is not under ``/daily/``."""
    path_without_day = concat(
        drop_last_chars(daily_path, len("-DD" + ARCHIVE_SUFFIX)), lit(ARCHIVE_SUFFIX)
    )
    position = instr(daily_path, "/daily/")
    return when(
        position > 0,
        overlay(path_without_day, lit("/monthly/"), position, len("/daily/")),
    )
