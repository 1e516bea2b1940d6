"""Time and date expressions that do not depend on the session time zone.

Event days and hours are always UTC.  Spark's ``to_date`` and ``date_trunc``
follow the session zone, so these helpers work on epoch microseconds instead,
which keeps results identical on any cluster setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Folder value of an event-date partition: two-digit month and day, four-digit year.
FOLDER_DATE_FORMAT = "MM-dd-yyyy"
_FOLDER_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def day_start(day: dt.date | str) -> Column:
    """Literal timestamp of 00:00 UTC on a day."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return utc_instant(dt.datetime(d.year, d.month, d.day))


def utc_instant(value: dt.datetime | str) -> Column:
    """Literal timestamp of a UTC wall-clock time, whatever the session zone."""
    v = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    v = v.replace(tzinfo=dt.timezone.utc)
    micros = int(v.timestamp()) * 1_000_000 + v.microsecond
    return F.timestamp_micros(F.lit(micros))


def parse_folder_date(col: Column | str) -> Column:
    """An event-date folder value ``MM-dd-yyyy`` as a date; null unless it is a real day."""
    c = _c(col)
    return F.when(c.rlike(_FOLDER_DATE_SHAPE), F.try_to_date(c, FOLDER_DATE_FORMAT))


def folder_date(col: Column | str) -> Column:
    """A date rendered as an event-date folder value."""
    return F.date_format(_c(col), FOLDER_DATE_FORMAT)


def parse_utc_date_time(date: Column | str, time: Column | str) -> Column:
    """Separate UTC ``yyyy-MM-dd`` and ``HH:mm:ss`` fields as a timestamp."""
    text = F.concat_ws(" ", _c(date), _c(time), F.lit("+0000"))
    ok = _c(date).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & _c(time).rlike(
        r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z")))


def parse_bracketed_time(col: Column | str) -> Column:
    """A ``[dd/Mon/yyyy:HH:mm:ss +hhmm]`` time converted to UTC by its own offset."""
    c = _c(col)
    ok = c.rlike(r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]$")
    inner = F.regexp_extract(c, r"^\[(.*)\]$", 1)
    return F.when(ok, F.try_to_timestamp(inner, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def parse_epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds with optional sign and fraction, as a UTC timestamp.

    Null for other text and for times outside the years 1 to 9999.
    """
    c = _c(col)
    seconds = F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), c.try_cast("decimal(18,6)"))
    known = seconds.between(F.lit(-62_135_596_800), F.lit(253_402_300_799))
    return F.when(known, F.timestamp_micros((seconds * F.lit(1_000_000)).cast("bigint")))


def day_interval_text(day: Column | str, sep: str = "_") -> Column:
    """A day's one-day interval as ``yyyy-MM-dd<sep>yyyy-MM-dd`` (end exclusive)."""
    d = _c(day)
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(sep),
                    F.date_format(F.date_add(d, 1), "yyyy-MM-dd"))
