"""Time rendering that does not depend on the session time zone.

Instants become wall-clock ``timestamp_ntz`` values of an explicit zone, counted
from the epoch, and those are written by a cast to text.  ``date_format`` is not
used for them: it reads them in the session's zone, where an hour may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """The local date-time (``timestamp_ntz``) of instant ``ts`` in ``zone``."""
    since_epoch = F.make_dt_interval(secs=F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def _date_and_time(ntz: Column) -> tuple[Column, Column]:
    """``yyyy-MM-dd`` and ``HH:mm:ss[.fraction]`` of a wall-clock value; the fraction has no trailing zeros."""
    parts = F.split(ntz.cast("string"), " ")
    return parts[0], parts[1]


def time_of_day(ts: Column, zone: str = "UTC") -> Column:
    """``HH:mm:ss`` of instant ``ts`` in ``zone``; the date is dropped."""
    return F.substring(_date_and_time(wall_clock(ts, zone))[1], 1, 8)


def to_rfc3339_utc(ts: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC, fraction truncated."""
    date, time = _date_and_time(wall_clock(ts))
    return F.concat(date, F.lit("T"), F.substring(time, 1, 8), F.lit("Z"))


def to_iso_offset(ts: Column, zone: str) -> Column:
    """Local time of ``ts`` in ``zone`` as ``yyyy-MM-dd'T'HH:mm:ss[.fraction]+HH:MM``.

    The fraction appears only when it is not zero and loses trailing zeros.
    """
    date, time = _date_and_time(wall_clock(ts, zone))
    seconds = offset_seconds(ts, zone)
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(seconds)
    hh = F.lpad(F.floor(mag / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((mag % 3600) / 60).cast("string"), 2, "0")
    return F.concat(date, F.lit("T"), time, sign, hh, F.lit(":"), mm)


def offset_seconds(ts: Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC at instant ``ts``, in whole seconds."""
    return _ntz_seconds(wall_clock(ts, zone)) - _ntz_seconds(wall_clock(ts, "UTC"))


def _ntz_seconds(ntz: Column) -> Column:
    """Seconds since 1970-01-01T00:00 of a wall-clock value, without any zone."""
    days = F.datediff(F.to_date(ntz), F.lit("1970-01-01").cast("date"))
    return days.cast("bigint") * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def utc_date(ts: Column) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return F.to_date(wall_clock(ts, "UTC"))


def format_date(d: Column, fmt: str = "dd/MM/yyyy") -> Column:
    return F.date_format(d, fmt)


def ordinal(n: Column) -> Column:
    """English ordinal of ``n``: 1st, 2nd, 3rd, 4th; only 11, 12 and 13 take ``th`` as exceptions."""
    suffix = (
        F.when(n.isin(11, 12, 13), F.lit("th"))
        .when(n % 10 == 1, F.lit("st"))
        .when(n % 10 == 2, F.lit("nd"))
        .when(n % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(n.cast("string"), suffix)
