"""Arrival batches and calendar parts of arrival times.

Jobs cut each stream into fixed 100-second arrival batches. A record's batch
number is computed from its arrival time alone, so it is the same whichever
micro-batch delivers the record and however often it is replayed.

All arithmetic is on epoch microseconds, which keeps the results independent of
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the first arrival batch of both streams (UTC).
STREAM_ORIGIN = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
# Length of one arrival batch in seconds; the jobs trigger every 100 seconds.
BATCH_SECONDS = 100

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _origin_micros(origin: dt.datetime) -> int:
    if origin.tzinfo is None:
        origin = origin.replace(tzinfo=dt.timezone.utc)
    return int(origin.timestamp()) * _MICROS_PER_SECOND + origin.microsecond


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def batch_number(
    ts: Column | str,
    origin: dt.datetime = STREAM_ORIGIN,
    seconds: int = BATCH_SECONDS,
) -> Column:
    """floor((ts - origin) / seconds) as BIGINT."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    offset = F.unix_micros(ts) - F.lit(_origin_micros(origin))
    return _floor_div(offset, seconds * _MICROS_PER_SECOND)


def batch_start(number: int, origin: dt.datetime = STREAM_ORIGIN, seconds: int = BATCH_SECONDS) -> Column:
    """When an arrival batch begins, as a constant that a table scan can compare its timestamps with."""
    return F.lit(origin + dt.timedelta(seconds=seconds * number))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    return _floor_div(micros_of_day, 3600 * _MICROS_PER_SECOND).cast("int")


def with_time_parts(df, ts: str = "arrival_ts", prefix: str = ""):
    """Add year, month, day and hour of ``ts`` in UTC, usable as partition columns."""
    d = utc_date(ts)
    return df.select(
        "*",
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        utc_hour(ts).alias(f"{prefix}hour"),
    )
