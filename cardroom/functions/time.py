"""Calendar buckets and time-range bounds as JVM-side column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Layouts accepted for a range bound; a bare date means its midnight.
_BOUND_LAYOUTS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d")

UNITS = ("month", "year")


def parse_bound(value: object) -> dt.datetime:
    """Turn a range bound into a datetime, or raise ValueError before any Spark work.

    Accepts datetime and date objects and strings in yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or
    yyyy-MM-ddTHH:mm:ss layout.
    """
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        text = value.strip()
        for layout in _BOUND_LAYOUTS:
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def bound_literal(value: object, dtype: DataType) -> Column:
    """A literal bound of the same type as the column it is compared with.

    Casting the bound, never the column, keeps the comparison pushable into the scan.
    A TIMESTAMP_NTZ column gets a wall-clock literal; a TIMESTAMP column gets the same wall
    clock read in the session time zone, as the column's own values are. A bound with a zone
    is that instant; against wall clocks it counts as its UTC time.
    """
    bound = parse_bound(value)
    wall_clock = isinstance(dtype, TimestampNTZType)
    if bound.tzinfo is not None:
        bound = bound.astimezone(dt.timezone.utc)
        if wall_clock:
            bound = bound.replace(tzinfo=None)
    return F.lit(bound.isoformat(" ")).cast("timestamp_ntz" if wall_clock else "timestamp")


def month_name(ts: Column | str) -> Column:
    """Full English month name of a timestamp; January of every year is one bucket."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "MMMM")


def calendar_year(ts: Column | str) -> Column:
    return F.year(ts)


def calendar_month(ts: Column | str) -> Column:
    return F.month(ts)


def calendar_bucket(ts: Column | str, unit: str) -> Column:
    """Bucket expression for a pivot: month name or calendar year. Unit names ignore case."""
    key = check_unit(unit)
    if key == "month":
        # The day of the timestamp decides the month, so truncating to a date first is a no-op.
        return month_name(ts)
    return calendar_year(ts)


def check_unit(unit: str) -> str:
    key = str(unit).strip().lower() if unit is not None else ""
    if key not in UNITS:
        raise ValueError(f"unknown calendar unit {unit!r}; use one of {', '.join(UNITS)}")
    return key


_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(ts: Column | str) -> Column:
    """TIMESTAMP (an instant) to TIMESTAMP_NTZ holding its UTC wall-clock time.

    Independent of the session time zone: the instant's microseconds since the epoch are
    added to the wall-clock epoch.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
