"""Wall-clock text of epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the
# range a timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00")


def local_time(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """The TIMESTAMP_NTZ wall time of epoch seconds in zone ``tz``; NULL
    outside the range a timestamp can hold."""
    in_range = epoch_seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    utc = F.timestamp_add("SECOND", F.when(in_range, epoch_seconds), _epoch())
    return utc if _is_utc(tz) else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def clock_text(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """'HH:mm:ss' (24-hour, zero-padded) of epoch seconds in ``tz``; NULL for
    NULL and for 0, which marks a missing contact time.

    In UTC the text is integer arithmetic on the seconds of the day, exact for
    any value.  In other zones the fields are read from a zone-free local
    timestamp, so times in a daylight-saving gap of the session zone are not
    moved."""
    if _is_utc(tz):
        day = F.pmod(epoch_seconds, F.lit(86400))
        text = F.format_string(
            "%02d:%02d:%02d", F.floor(day / 3600).cast("int"), F.floor(F.pmod(day, F.lit(3600)) / 60).cast("int"),
            F.pmod(day, F.lit(60)).cast("int"),
        )
    else:
        t = local_time(epoch_seconds, tz)
        text = F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))
    return F.when(epoch_seconds.isNotNull() & (epoch_seconds != F.lit(0)), text)
