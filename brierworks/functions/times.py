"""Wall-clock time helpers that do not depend on any time zone setting.

All times in the tables are UTC wall-clock ``timestamp_ntz`` values. Python
``datetime`` literals and file modification times are converted without passing
through the session or process time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the clock reading of ``value``
    (a naive datetime, or an aware one taken in UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_wall_clock(instant: Column) -> Column:
    """The UTC clock reading of an instant (``timestamp``) as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.unix_micros(instant)
    return epoch + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` clock reading,
    computed from its calendar parts so that no time zone (and no daylight-saving
    shift) enters."""
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with microsecond fraction
    return (day * F.lit(86_400_000_000) + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours (negative when ``end`` is earlier), zone-free."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(3.6e9)
