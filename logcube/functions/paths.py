"""Batch dates and the folder layout of a site's daily data, as Column expressions.

Folders, relative to the source root::

    <site>/rawdata/YYYY/MM/DD                raw files of one arrival day
    <site>/rawdata/YYYY/MM                   the month above it
    <site>/enriched/YYYY/MM/DD/date=MM-DD-YYYY/   enriched rows by event day
    <site>/enriched/phoenix/YYYY/MM/DD        keyed-table input
    <site>/enriched/ip/YYYY/MM/DD             IP side table
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_date(clock_date: str | dt.date, override: str | dt.date | None = None) -> Column:
    """The run date: the override when given, else the day before the clock date."""
    clock = dt.date.fromisoformat(clock_date) if isinstance(clock_date, str) else clock_date
    if override is not None:
        day = dt.date.fromisoformat(override) if isinstance(override, str) else override
        return F.lit(day)
    return F.date_sub(F.lit(clock), 1)


def site_dirs(site: Column, run_date: Column) -> dict[str, Column]:
    """Raw, month, enriched, keyed and IP folders of a site for a run date."""
    ymd = F.date_format(run_date, "yyyy/MM/dd")
    ym = F.date_format(run_date, "yyyy/MM")
    return {
        "raw_dir": F.concat_ws("/", site, F.lit("rawdata"), ymd),
        "month_dir": F.concat_ws("/", site, F.lit("rawdata"), ym),
        "enriched_dir": F.concat_ws("/", site, F.lit("enriched"), ymd),
        "keyed_dir": F.concat_ws("/", site, F.lit("enriched/phoenix"), ymd),
        "ip_dir": F.concat_ws("/", site, F.lit("enriched/ip"), ymd),
    }


def date_from_path(path: Column) -> Column:
    """The ``yyyy/MM/dd`` date in a folder path's last 10 characters."""
    return F.try_to_date(F.substring(path, -10, 10), "yyyy/MM/dd")
