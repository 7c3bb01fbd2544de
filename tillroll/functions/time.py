"""Instants: ISO-8601 parsing, truncation, shifting and rendering.

All arithmetic runs on microseconds since the epoch, so no result depends on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_text

MICROS_PER_MILLI = 1_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# A date, optionally 'T' or one space and hh:mm[:ss[.fraction]], then
# optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


# The clock part after the date, and a trailing zone designator.
_CLOCK_PATTERN = r"^.{10}[T ]([0-9:.]+)"
_ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
# A whole date and clock with a zone that Spark's cast takes as it is (offsets under 18 hours).
_FULL_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
    r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])$"
)


def coerce_timestamp(c: Column) -> Column:
    """Parse ISO-8601 text into a UTC instant, NULL when invalid.

    Each value is parsed on its own: the text is stripped, must match the
    ISO shape, and must name a real calendar date and clock time (hours
    0-23, minutes and seconds 0-59, offsets under 24 hours).  No zone means
    UTC; offsets convert to UTC; fractions beyond microseconds are cut off.
    Never raises.

    Text with date, clock and zone, as most events have it, is cast directly.
    In other text, the date and clock are rewritten as full UTC wall-clock text,
    which Spark's cast validates against the calendar; the offset is then
    applied as exact arithmetic.
    """
    text = strip_text(c)
    return F.when(text.rlike(_FULL_INSTANT_PATTERN), text.try_cast("timestamp")).otherwise(_rewritten_instant(text))


def _rewritten_instant(text: Column) -> Column:
    clock = F.regexp_extract(text, _CLOCK_PATTERN, 1)
    full_clock = (
        F.when(clock == "", F.lit("00:00:00"))
        .when(F.length(clock) == 5, F.concat(clock, F.lit(":00")))
        .otherwise(clock)
    )
    wall = F.concat(F.substring(text, 1, 10), F.lit("T"), full_clock, F.lit("+00:00")).try_cast("timestamp")
    zone = F.regexp_extract(text, _ZONE_PATTERN, 1)
    offset_h = F.substring(zone, 2, 2).try_cast("int")
    offset_m = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(sign * (offset_h * 60 + offset_m))
    valid = text.rlike(ISO_INSTANT_PATTERN) & (
        zone.isin("", "Z") | ((offset_h < 24) & (offset_m < 60))
    )
    return F.when(
        valid,
        F.timestamp_micros(F.unix_micros(wall) - offset_minutes.cast("long") * MICROS_PER_MINUTE),
    )


def cast_timestamp(c: Column) -> Column:
    """Strict cast to a timestamp; a no-op on a timestamp column."""
    return c.cast("timestamp")


def truncate_to_millis(c: Column) -> Column:
    """Truncate an instant toward the past to a whole millisecond."""
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_MILLI)))


def start_of_utc_day(c: Column) -> Column:
    """The start of the instant's UTC day, whatever the session time zone."""
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_DAY)))


def day_start(day: dt.date) -> Column:
    """The instant at which a UTC day starts, whatever the time zone of session and process."""
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY))


def utc_date(c: Column) -> Column:
    """The instant's UTC day as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def start_of_utc_hour(c: Column) -> Column:
    """The start of the instant's UTC hour, whatever the session time zone."""
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(60 * MICROS_PER_MINUTE)))


def utc_month(c: Column) -> Column:
    """The instant's UTC calendar month, as whole months since January 1970."""
    day = F.date_from_unix_date((F.unix_micros(start_of_utc_day(c)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(months: Column) -> Column:
    """The instant at which a month counted by ``utc_month`` starts."""
    first = F.make_date((F.floor(months / 12) + 1970).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1))
    return F.timestamp_micros(F.unix_date(first).cast("long") * MICROS_PER_DAY)


def truncate_timestamp(c: Column, unit: str) -> Column:
    """Truncate to ``"millisecond"`` or to the UTC ``"day"``."""
    return {"millisecond": truncate_to_millis, "day": start_of_utc_day}[unit](c)


def shift_timestamp(c: Column, days: int | Column = 0, minutes: int | Column = 0) -> Column:
    """Add (or, with negative counts, subtract) whole days and minutes.

    A day is exactly 86,400 seconds.
    """
    delta = F.lit(days).cast("long") * MICROS_PER_DAY + F.lit(minutes).cast("long") * MICROS_PER_MINUTE
    return F.timestamp_micros(F.unix_micros(c) + delta)


def _utc_parts(c: Column):
    us = F.unix_micros(c)
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    hours = (in_day / 3_600_000_000).cast("int")
    minutes = (F.pmod(in_day, F.lit(3_600_000_000)) / MICROS_PER_MINUTE).cast("int")
    seconds = (F.pmod(in_day, F.lit(MICROS_PER_MINUTE)) / 1_000_000).cast("int")
    micros = F.pmod(in_day, F.lit(1_000_000)).cast("int")
    return date_text, hours, minutes, seconds, micros


def format_iso_timestamp(c: Column) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC."""
    date_text, h, m, s, us = _utc_parts(c)
    return F.when(
        c.isNotNull(), F.format_string("%sT%02d:%02d:%02d.%06d+00:00", date_text, h, m, s, us)
    )


def format_timestamp_text(c: Column) -> Column:
    """Render an instant as ``YYYY-MM-DD HH:MM:SS`` in UTC (sub-seconds dropped)."""
    date_text, h, m, s, _ = _utc_parts(c)
    return F.when(c.isNotNull(), F.format_string("%s %02d:%02d:%02d", date_text, h, m, s))
