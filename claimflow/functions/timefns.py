"""Time expressions that do not depend on the session time zone.

Timestamps in the claims tables are instants. Bins, dates and rendered ids
are computed from epoch microseconds, so they are UTC whatever the session
time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def epoch_bin(ts: Column, seconds: int | Column) -> Column:
    """Start of the epoch-aligned bin of `seconds` holding `ts`."""
    us = F.unix_micros(ts)
    width = (F.lit(seconds) if isinstance(seconds, int) else seconds).cast("long") * _MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, width))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (_MICROS_PER_SECOND * _SECONDS_PER_DAY)).cast("int"))


def utc_compact(ts: Column, date_time_sep: str = "-") -> Column:
    """`yyyyMMdd<sep>HHmmss` of an instant in UTC."""
    secs = F.floor(F.unix_micros(ts) / _MICROS_PER_SECOND)
    sod = F.pmod(secs, _SECONDS_PER_DAY)
    day = F.date_format(utc_date(ts), "yyyyMMdd")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        day,
        F.lit(date_time_sep),
        two(F.floor(sod / 3600)),
        two(F.floor(F.pmod(sod, 3600) / 60)),
        two(F.pmod(sod, 60)),
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / (3600.0 * _MICROS_PER_SECOND)


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(_MICROS_PER_SECOND)


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * _MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def key_digits(key: Column, n: int = 4) -> Column:
    """`n` digits derived from a key by hashing: repeatable, not unique."""
    return F.lpad(F.pmod(F.xxhash64(key), F.lit(10**n)).cast("string"), n, "0")
