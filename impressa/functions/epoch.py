"""UTC calendar parts of epoch seconds, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(epoch_seconds: Column) -> Column:
    """Hour of day (0 to 23) in UTC."""
    return F.floor(F.pmod(epoch_seconds, F.lit(86400)) / 3600).cast("int")


def year_bounds(year: int) -> tuple[int, int]:
    """First second of ``year`` and of the next year, in UTC epoch seconds."""
    start = int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    return start, end


def outside_year(epoch_seconds: Column, year: int) -> Column:
    """True when the instant is not in calendar ``year`` (UTC)."""
    start, end = year_bounds(year)
    return (epoch_seconds < start) | (epoch_seconds >= end)
