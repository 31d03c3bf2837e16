"""Days, hours and moments in UTC, whatever the session's time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000


def _start(time: Column | str, micros: int) -> Column:
    at = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    return at - F.pmod(at, F.lit(micros))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_add(F.lit("1970-01-01").cast("date"), (_start(time, DAY) / DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The timestamp at which the UTC hour of ``time`` starts."""
    return F.timestamp_micros(_start(time, HOUR))


def utc_moment(text: str) -> Column:
    """A timestamp from text such as ``2026-03-15 00:00:00``, read as UTC unless it names an offset."""
    zoned = re.search(r"(?:Z|UTC|[+-]\d\d:?\d\d)$", text.strip())
    return F.lit(text if zoned else f"{text.strip()}+00:00").cast("timestamp")
