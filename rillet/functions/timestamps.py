"""Strict ISO-8601 parsing and UTC calendar parts, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, optional 'T' or one space with hh:mm or hh:mm:ss and an
# optional fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_iso_timestamp(col: Column | str) -> Column:
    """Timestamp of a strict ISO-8601 string; null for any other text or an impossible date.

    A string without zone is read as UTC and an offset is converted to UTC, so the
    result never depends on ``spark.sql.session.timeZone``.  One regular
    expression validates the shape; the pieces are then cut out by position
    (the shape fixes where they are) and the normalised text is cast.
    """
    s = F.col(col) if isinstance(col, str) else col
    n = F.length(s)
    has_offset = F.substring(s, -6, 1).isin("+", "-") & (F.substring(s, -3, 1) == ":")
    zone_len = F.when(s.endswith("Z"), 1).when(has_offset, 6).otherwise(0)
    zone = F.when(zone_len == 0, F.lit("Z")).otherwise(F.substring(s, -6, 6))
    zone = F.when(zone_len == 1, F.lit("Z")).otherwise(zone)
    has_time = F.substring(s, 11, 1).isin("T", " ")
    has_seconds = F.substring(s, 17, 1) == ":"
    time = F.when(has_time, F.substring(s, F.lit(12), n - 11 - zone_len)).otherwise(F.lit("00:00"))
    time = F.when(has_time & ~has_seconds, F.concat(time, F.lit(":00"))).otherwise(time)
    time = F.when(~has_time, F.lit("00:00:00")).otherwise(time)
    normalized = F.concat(F.substring(s, 1, 10), F.lit("T"), time, zone)
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, at microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)
