"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_SECONDS = 86_400


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of ``timestamp`` as a string such as ``2024-03``."""
    return F.substring_index(utc_day(timestamp).cast("string"), "-", 2)


def utc_quarter(timestamp: Column | str) -> Column:
    """Return the first day of the UTC quarter containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "quarter")
