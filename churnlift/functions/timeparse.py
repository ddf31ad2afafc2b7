"""Strict parsing of date and time text, and day ages.

Raw tables carry dates as text. Only exactly zero-padded ``yyyy-MM-dd`` and
``yyyy-MM-dd HH:mm:ss`` text naming a real calendar value is accepted; any
other text (other orders, slashes, missing padding, surrounding spaces, a
time part on a date, words) parses to null. Parsing never raises, so a bad
row can be counted or set aside instead of failing the job.

All values are zone-less (``TIMESTAMP_NTZ``) and every computation here is
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"
_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; null when not valid.

    The shape check admits only zero-padded digits in the fixed layout; the
    cast then rejects impossible calendar values (2023-02-29, hour 24).
    """
    s = _col(c)
    shaped = (F.length(s) == 19) & s.rlike(_TIME_PATTERN)
    return F.when(shaped, s.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to that day's midnight as ``TIMESTAMP_NTZ``; null when not valid."""
    s = _col(c)
    shaped = (F.length(s) == 10) & s.rlike(_DATE_PATTERN)
    return F.when(shaped, s.try_cast("timestamp_ntz"))


def parse_text(c: str | Column, kind: str) -> Column:
    """Parse by kind: ``"date"`` or ``"time"``."""
    if kind == "date":
        return parse_date(c)
    if kind == "time":
        return parse_time(c)
    raise ValueError(f"unknown time kind {kind!r}")


def ntz_literal(value: str) -> Column:
    """A zone-less timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    if parse_time_text_ok(value):
        return F.expr(f"TIMESTAMP_NTZ'{value}'")
    raise ValueError(f"expected yyyy-MM-dd HH:mm:ss, got {value!r}")


def parse_time_text_ok(value: str) -> bool:
    import datetime

    try:
        datetime.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return False
    return len(value) == 19


def days_before(ts: str | Column, cutoff: str | Column) -> Column:
    """Whole 24-hour periods from ``ts`` to ``cutoff`` (text or a zone-less time column),
    truncated toward zero.

    Negative for times after the cutoff. Computed on the zone-less interval
    ``cutoff - ts``, so daylight-saving rules never shift a day.
    """
    return F.extract(F.lit("DAY"), (ntz_literal(cutoff) if isinstance(cutoff, str) else cutoff) - _col(ts)).cast("bigint")


def ntz_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less time, as a double.

    Monotone in ``ts`` and independent of the session zone; used to order and
    bucket times numerically.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("double")
    secs = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return days * 86400.0 + secs.cast("double")
