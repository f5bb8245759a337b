"""Safe casts and small scalar helpers shared by the models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Date from text written YYYY-MM-DD (surrounding spaces ignored); NULL for anything else.

    Impossible days such as 1987-04-31, DD/MM/YYYY and the export marker ``\\N`` give NULL
    instead of failing the job, as a safe cast should.
    """
    return F.try_to_date(F.trim(_c(c)), "yyyy-MM-dd")


def to_int(c: Column | str) -> Column:
    """Integer from text, NULL when the text is not a number."""
    return _c(c).try_cast("int")


def utc_timestamp(c: Column | str) -> Column:
    """Timestamp from ISO-8601 text without offset, with or without a fraction; NULL if bad."""
    return F.try_to_timestamp(_c(c))


def minute_of(c: Column | str) -> Column:
    """Floor a timestamp to its minute."""
    return F.date_trunc("minute", _c(c))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """'forename surname'; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def utc_instant(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
                second: int = 0) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    epoch = _dt.datetime(year, month, day, hour, minute, second, tzinfo=_dt.timezone.utc)
    seconds = (epoch - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)).total_seconds()
    return F.timestamp_seconds(F.lit(int(seconds)))
