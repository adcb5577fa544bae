"""Epoch values to calendar parts at a fixed UTC offset.

Tracking clients send epoch seconds or milliseconds in the same key.  The
rule is textual: a value whose decimal text has exactly 10 characters is
seconds, anything else is milliseconds.  Calendar parts are computed by
integer arithmetic on the shifted epoch, so results never depend on the
session time zone and have no daylight-saving effects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET_MINUTES = 8 * 60  # UTC+8

_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
_MINUTE_MS = 60_000
# Keep instants inside years 0001-9999 so date arithmetic never overflows.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def representable(millis: Column) -> Column:
    """The instant, or NULL where it lies outside the years 1 to 9999."""
    return F.when(millis.between(_MIN_MS, _MAX_MS), millis)


def epoch_millis(epoch: Column) -> Column:
    """Milliseconds since the epoch from a seconds-or-milliseconds value (10-character rule).

    NULL for an instant outside the years 1 to 9999.
    """
    return representable(F.when(F.length(epoch.cast("string")) == 10, epoch * 1000).otherwise(epoch))


def _local_millis(millis: Column, offset_minutes: int) -> Column:
    local = F.try_add(millis, F.lit(offset_minutes * _MINUTE_MS))
    return F.when((local >= _MIN_MS) & (local <= _MAX_MS), local)


def _local_date(local: Column) -> Column:
    days = F.floor((local - F.pmod(local, F.lit(_DAY_MS))) / _DAY_MS).try_cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def calendar_parts(millis: Column, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> dict[str, Column]:
    """year, month, day, hour, minute (BIGINT) of an epoch-millisecond instant at the offset."""
    local = _local_millis(millis, offset_minutes)
    date = _local_date(local)
    in_day = F.pmod(local, F.lit(_DAY_MS))
    return {
        "year": F.year(date).cast("bigint"),
        "month": F.month(date).cast("bigint"),
        "day": F.dayofmonth(date).cast("bigint"),
        "hour": F.floor(in_day / _HOUR_MS).cast("bigint"),
        "minute": F.floor(F.pmod(in_day, F.lit(_HOUR_MS)) / _MINUTE_MS).cast("bigint"),
    }


def event_time_text(millis: Column, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch-millisecond instant at the offset, seconds floored."""
    local = _local_millis(millis, offset_minutes)
    in_day = F.pmod(local, F.lit(_DAY_MS))

    def two(c: Column) -> Column:
        return F.lpad(F.floor(c).cast("string"), 2, "0")

    return F.concat(
        _local_date(local).cast("string"),
        F.lit(" "),
        two(in_day / _HOUR_MS),
        F.lit(":"),
        two(F.pmod(in_day, F.lit(_HOUR_MS)) / _MINUTE_MS),
        F.lit(":"),
        two(F.pmod(in_day, F.lit(_MINUTE_MS)) / 1000),
    )


def time_map(epoch: Column, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """``map<string,bigint>`` with ``time`` (the input as given) and its calendar parts."""
    parts = calendar_parts(epoch_millis(epoch), offset_minutes)
    return F.when(
        epoch.isNotNull() & parts["year"].isNotNull(),
        F.create_map(
            F.lit("time"), epoch.cast("bigint"),
            *[x for k, v in parts.items() for x in (F.lit(k), v)],
        ),
    )
