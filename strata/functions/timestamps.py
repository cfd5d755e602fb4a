"""Time expressions that do not depend on the session time zone.

Producers send event times as text.  Only RFC 3339 date-times are accepted: a calendar date, ``T``
(either case), a time, an optional fraction, and ``Z`` (either case) or a numeric offset.  The instant is
computed with integer arithmetic on microseconds, so it is the same whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an RFC 3339 date-time; ranges are checked separately.
RFC3339_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|([+-])(\d{2}):(\d{2}))\z"

_MICROS_PER_DAY = 86_400_000_000


class _Parts:
    """Pieces of a text already known to have the RFC 3339 shape: fixed offsets for date and time, the
    zone at the end (``Z`` or ``+HH:MM``), and the optional fraction in between."""

    def __init__(self, text: Column):
        self.day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
        self.hour = F.substring(text, 12, 2).try_cast("int")
        self.minute = F.substring(text, 15, 2).try_cast("int")
        self.second = F.substring(text, 18, 2).cast("int")
        is_z = F.upper(F.substring(text, -1, 1)) == "Z"
        zone_len = F.when(is_z, F.lit(1)).otherwise(F.lit(6))
        rest = F.substring(text, F.lit(20), F.length(text))
        self.fraction = F.substring(rest, F.lit(1), F.length(rest) - zone_len)
        self.sign = F.when(is_z, F.lit(1)).when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        self.off_h = F.when(is_z, F.lit(0)).otherwise(F.substring(text, -5, 2).try_cast("int"))
        self.off_m = F.when(is_z, F.lit(0)).otherwise(F.substring(text, -2, 2).try_cast("int"))


def rfc3339_is_valid(text: Column) -> Column:
    """True when the whole text is a valid RFC 3339 date-time (existing date, in-range time and offset)."""
    shaped = text.rlike(RFC3339_PATTERN)
    p = _Parts(text)
    in_range = ((p.hour <= 23) & (p.minute <= 59) & (p.second <= 59) & (p.off_h <= 23) & (p.off_m <= 59)
                & p.day.isNotNull())
    return F.coalesce(shaped & F.when(shaped, in_range), F.lit(False)) & text.isNotNull()


def rfc3339_to_utc(text: Column) -> Column:
    """The UTC instant an RFC 3339 date-time denotes, NULL for anything else.

    The offset is subtracted to reach UTC; digits of the fraction beyond microseconds are truncated.
    """
    p = _Parts(text)
    micros_frac = F.when(F.length(p.fraction) == 0, F.lit(0)).otherwise(
        F.rpad(F.substring(p.fraction, 2, 6), 6, "0").try_cast("long"))
    local_micros = (F.unix_date(p.day).cast("long") * F.lit(_MICROS_PER_DAY)
                    + p.hour.cast("long") * 3_600_000_000 + p.minute.cast("long") * 60_000_000
                    + p.second.cast("long") * 1_000_000 + micros_frac)
    utc_micros = local_micros - p.sign * (p.off_h.cast("long") * 3_600_000_000 + p.off_m.cast("long") * 60_000_000)
    return F.when(rfc3339_is_valid(text), F.timestamp_micros(utc_micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))