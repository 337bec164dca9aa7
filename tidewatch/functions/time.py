"""Time windows and window-anchored buckets.

A window is half-open, ``[start, end)``. Buckets are counted from the window
start, not from the epoch, so a window that starts at 00:17 has buckets that
start at 00:17, 06:17, 12:17 and so on.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
MICROS_PER_SECOND = 1_000_000


def parse_instant(value: str | datetime) -> datetime:
    """ISO 8601 text or a datetime as an aware UTC datetime; naive means UTC."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = value.strip()
        if text.endswith("Z") or text.endswith("z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def to_micros(dt: datetime) -> int:
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time window. An empty or inverted window is an error."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(f"empty or inverted window: start {self.start} >= end {self.end}")

    @classmethod
    def of(cls, start: str | datetime, end: str | datetime) -> "TimeWindow":
        return cls(parse_instant(start), parse_instant(end))

    @classmethod
    def look_back(cls, hours: float = 24.0, now: datetime | None = None) -> "TimeWindow":
        end = parse_instant(now or datetime.now(timezone.utc))
        return cls(end - timedelta(hours=hours), end)

    @property
    def start_us(self) -> int:
        return to_micros(self.start)

    @property
    def end_us(self) -> int:
        return to_micros(self.end)

    def start_lit(self) -> Column:
        return F.timestamp_micros(F.lit(self.start_us))

    def end_lit(self) -> Column:
        return F.timestamp_micros(F.lit(self.end_us))

    def contains(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts >= self.start_lit()) & (ts < self.end_lit())

    def bucket_count(self, width: timedelta) -> int:
        width_us = to_micros(datetime(1970, 1, 1, tzinfo=timezone.utc) + width)
        span = self.end_us - self.start_us
        return -(-span // width_us)

    def describe(self) -> dict:
        return {"start": self.start.isoformat(), "end": self.end.isoformat()}


def width_micros(width: timedelta) -> int:
    return int(width / timedelta(microseconds=1))


def bucket_index(ts: Column | str, window: TimeWindow, width: timedelta) -> Column:
    """Index of the window-anchored bucket holding ``ts``; ts must lie in the window."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    offset = F.unix_micros(ts) - F.lit(window.start_us)
    return F.floor(offset / F.lit(width_micros(width))).cast("int")


def bucket_start(index: Column, window: TimeWindow, width: timedelta) -> Column:
    return F.timestamp_micros(F.lit(window.start_us) + index.cast("long") * F.lit(width_micros(width)))


def bucket_end(index: Column, window: TimeWindow, width: timedelta) -> Column:
    """End of a bucket, clipped to the window end."""
    raw = F.lit(window.start_us) + (index.cast("long") + 1) * F.lit(width_micros(width))
    return F.timestamp_micros(F.least(raw, F.lit(window.end_us)))


def stamp(ts: Column) -> Column:
    """Compact UTC stamp ``YYYYMMDDTHHMMSSZ``; the session time zone must be UTC."""
    return F.date_format(ts, STAMP_FORMAT)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in seconds, with microsecond precision."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
