"""Event-time rules: the strict ISO text format, window assignment and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: yyyy-M-dTH:m:s.fZ with a four-digit year, one or two
# digits for the other fields, 1 to 6 fraction digits, and T and Z in either case.
# There is no year 0000, and nothing may follow, not even a line end.
ISO_UTC_PATTERN = (r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
                   r"\.[0-9]{1,6}[Zz]\z")

MICROS_PER_MINUTE = 60 * 1_000_000


def iso_utc_to_timestamp(text: Column) -> Column:
    """Strict ISO UTC text to a timestamp truncated to milliseconds; null if rejected.

    The pattern guards the shape; the cast then rejects impossible dates and times
    (30 February, hour 24).
    """
    cast = F.upper(text).try_cast("timestamp")
    return F.when(text.rlike(ISO_UTC_PATTERN), F.timestamp_millis(F.unix_millis(cast)))


def timestamp_to_iso_utc(ts: Column) -> Column:
    """A timestamp as yyyy-MM-ddTHH:mm:ss.SSSZ in UTC (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def window_end(start: Column, minutes: int) -> Column:
    return start + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def hhmm_label(ts: Column, tz: str | None = None) -> Column:
    """Wall-clock HH:mm of an instant, in UTC or in the named zone."""
    shifted = ts if tz in (None, "UTC") else F.from_utc_timestamp(ts, tz)
    return F.date_format(shifted, "HH:mm")
