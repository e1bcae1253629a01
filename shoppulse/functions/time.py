"""Time helpers: local date and hour of epoch values, date-time text layouts.

Local time is a fixed offset from UTC (default UTC+8, which has had no daylight
saving since 1991). The arithmetic is done on epoch numbers, so results never
depend on the session or JVM time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
DATETIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The calendar repeats every 400 years.
_CYCLE_DAYS = 146_097
# Epoch milliseconds that a timestamp can hold.
_MAX_INSTANT_MS = 2**63 // 1000 - 1


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def slot_of(ts_ms, width_ms: int) -> Column:
    """Number of the ``width_ms``-long slot that holds a time; exact for every long."""
    ts_ms, width = _col(ts_ms), F.lit(width_ms).cast("bigint")
    whole = F.call_function("div", ts_ms, width)
    return whole - F.when((ts_ms < 0) & (ts_ms % width != 0), 1).otherwise(0)


def _local_day(ts_ms, offset_hours: int) -> Column:
    """Days since 1970-01-01 in local time."""
    ms_of_day = F.pmod(_col(ts_ms), F.lit(MS_PER_DAY).cast("bigint")) + offset_hours * MS_PER_HOUR
    return slot_of(ts_ms, MS_PER_DAY) + F.floor(ms_of_day / MS_PER_DAY)


def _local_ms_of_day(ts_ms, offset_hours: int) -> Column:
    return F.pmod(F.pmod(_col(ts_ms), F.lit(MS_PER_DAY).cast("bigint")) + offset_hours * MS_PER_HOUR, F.lit(MS_PER_DAY))


def date_text(days) -> Column:
    """``yyyy-MM-dd`` of a number of days since 1970-01-01; years of more than four digits get a sign."""
    days = _col(days)
    cycle = slot_of(days, _CYCLE_DAYS)
    near = F.date_from_unix_date(F.pmod(days, F.lit(_CYCLE_DAYS)).cast("int"))
    year = F.year(near) + cycle * 400
    digits = F.abs(year).cast("string")
    sign = F.when(year < 0, "-").when(year > 9999, "+").otherwise("")
    return F.concat(sign, F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits),
                    F.date_format(near, "-MM-dd"))


def day_number(text) -> Column:
    """Days since 1970-01-01 of a date written by :func:`date_text`; orders dates of any year."""
    text = _col(text)
    year = F.substring(text, F.lit(1), F.length(text) - 6).try_cast("bigint")
    cycle = slot_of(year - 2000, 400)
    near = F.concat((year - cycle * 400).cast("string"), F.right(text, F.lit(6)))
    return F.unix_date(near.try_cast("date")) + cycle * _CYCLE_DAYS


def local_date(ts_ms, offset_hours: int = 8) -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond value in local time."""
    return date_text(_local_day(ts_ms, offset_hours))


def local_hour(ts_ms, offset_hours: int = 8) -> Column:
    """Zero-padded hour ``00``-``23`` of an epoch-millisecond value in local time."""
    return F.lpad(F.floor(_local_ms_of_day(ts_ms, offset_hours) / MS_PER_HOUR).cast("string"), 2, "0")


def local_minute_text(ts_ms, offset_hours: int = 8) -> Column:
    """``yyyy-MM-dd HH:mm`` of an epoch-millisecond value in local time."""
    minute_of_day = F.floor(_local_ms_of_day(ts_ms, offset_hours) / 60_000)
    return F.concat(local_date(ts_ms, offset_hours), F.lit(" "),
                    F.lpad(F.floor(minute_of_day / 60).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_col(ts))


def instant(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond value; null for one that no timestamp can hold."""
    return F.when(ms.between(-_MAX_INSTANT_MS, _MAX_INSTANT_MS), F.timestamp_millis(ms))


def is_datetime_text(text) -> Column:
    """True when text is laid out exactly ``yyyy-MM-dd HH:mm:ss``."""
    return F.coalesce(_col(text).rlike(DATETIME_LAYOUT), F.lit(False))


def date_of_datetime_text(text) -> Column:
    return F.when(is_datetime_text(text), F.substring(_col(text), 1, 10))


def hour_of_datetime_text(text) -> Column:
    return F.when(is_datetime_text(text), F.substring(_col(text), 12, 2))


def datetime_text_ms(text, offset_hours: int = 8) -> Column:
    """Epoch milliseconds of a local ``yyyy-MM-dd HH:mm:ss`` text, null for other layouts or impossible times."""
    text = _col(text)
    hour, minute, second = (F.substring(text, at, 2).try_cast("int") for at in (12, 15, 18))
    seconds = (hour - offset_hours) * 3600 + minute * 60 + second
    day = F.unix_date(parse_date_text(date_of_datetime_text(text))).cast("bigint")
    return F.when((hour < 24) & (minute < 60) & (second < 60), day * MS_PER_DAY + seconds * 1000)


def parse_date_text(text) -> Column:
    """A ``yyyy-MM-dd`` date, null for other layouts or impossible dates."""
    text = _col(text)
    return F.when(text.rlike(DATE_LAYOUT), F.try_to_date(text, "yyyy-MM-dd"))


def previous_day(day: str) -> Column:
    return F.date_sub(F.lit(day).cast("date"), 1).cast("string")
