"""Event-time helpers: epoch conversions, tumbling windows and their labels.

Dates and labels are computed on UTC wall-clock time with ``timestamp_ntz``
arithmetic, so results do not depend on the session time zone. Window
labels can be rendered in another zone on request.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow import settings

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def window_start_ms(event_ms: Column, size_seconds: int = settings.WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ms``."""
    size = size_seconds * 1000
    return (F.floor(event_ms / F.lit(size)) * F.lit(size)).cast("bigint")


def seconds_to_ms(seconds: Column) -> Column:
    """Epoch seconds as epoch ms; null instead of an overflow error."""
    return F.try_multiply(seconds.cast("bigint"), F.lit(1000).cast("bigint"))


def instant(ms: str) -> Column:
    """Timestamp of an epoch-ms instant; null when no timestamp can hold it."""
    return F.when(F.abs(F.col(ms).cast("decimal(20,0)")) < 253_402_300_800_000, F.timestamp_millis(ms))


def utc_wall(ms: Column) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of an epoch-ms instant; null when out of range."""
    secs = ms.try_cast("decimal(20,0)") / F.lit(1000)
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=secs.try_cast("decimal(18,6)"))


def label(ms: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch-ms instant in ``zone``."""
    wall = utc_wall(ms)
    if zone != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
    return F.date_format(wall, settings.WINDOW_TEXT_FORMAT)


def window_labels(start_ms: Column, size_seconds: int = settings.WINDOW_SECONDS,
                  zone: str = "UTC") -> tuple[Column, Column]:
    """``(stt, edt)`` text bounds of the window starting at ``start_ms``."""
    return label(start_ms, zone), label(F.try_add(start_ms, F.lit(size_seconds * 1000)), zone)


def emission_ms() -> Column:
    """Wall-clock time of emission, epoch ms."""
    return F.unix_millis(F.current_timestamp())


def utc_day_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant."""
    return F.to_date(utc_wall(ms))


def parse_day(day: str | None) -> _dt.date:
    """A ``yyyyMMdd`` parameter as a date; today (UTC) when not given."""
    if day is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    return _dt.datetime.strptime(str(day), "%Y%m%d").date()


def text_wall(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a ``timestamp_ntz``; null when it does not read as one."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    wall = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    part(18, 2).cast("decimal(16,6)"))
    return F.when(ok, wall)


def text_time_ms(text: Column) -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` text (UTC), or of integer epoch-ms text."""
    is_int = text.rlike(r"^-?[0-9]+$")
    wall = text_wall(text)
    since = (F.unix_date(F.to_date(wall)).cast("bigint") * 86_400_000 + F.hour(wall) * 3_600_000
             + F.minute(wall) * 60_000 + F.second(wall) * 1000)
    return F.when(is_int, text.try_cast("bigint")).otherwise(since.cast("bigint"))


def text_date(text: Column) -> Column:
    """``yyyy-MM-dd`` of ``yyyy-MM-dd HH:mm:ss`` text; null when it does not read as one."""
    return F.date_format(text_wall(text), "yyyy-MM-dd")
