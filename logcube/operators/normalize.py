"""Row-level projections applied to parsed requests before they are stored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions import timefmt
from logcube.functions.text import base_name, to_long
from logcube.session import work_dir

_CASE_FUNCS = {"lower": F.lower, "upper": F.upper}


def normalize_case(df: DataFrame, rules: Mapping[str, str] | None = None) -> DataFrame:
    """Apply ``column -> 'lower' | 'upper'`` rules in one projection.

    Columns the frame lacks are skipped; an unknown mode raises.  Nulls stay
    null and applying the rules twice changes nothing.
    """
    rules = schemas.CASE_RULES if rules is None else rules
    present = set(df.columns)
    updates = {}
    for column, mode in rules.items():
        if mode not in _CASE_FUNCS:
            raise ValueError(f"unknown case mode {mode!r} for column {column!r}")
        if column in present:
            updates[column] = _CASE_FUNCS[mode](F.col(column))
    return df.withColumns(updates) if updates else df


def add_reserved_columns(df: DataFrame,
                         string_names: Iterable[str] = schemas.RESERVED_STRING_COLUMNS,
                         long_names: Iterable[str] = schemas.RESERVED_LONG_COLUMNS) -> DataFrame:
    """Append spare columns (null strings, then null longs) the frame lacks."""
    present = set(df.columns)
    new = [F.lit(None).cast("string").alias(n) for n in string_names if n not in present]
    new += [F.lit(None).cast("bigint").alias(n) for n in long_names if n not in present]
    return df.select("*", *new)


def conform_schema(df: DataFrame, schema=None, keep: Iterable[str] = ()) -> DataFrame:
    """Project any parsed layout onto the enriched column order and types.

    Missing columns become typed nulls; text byte counts become longs (null
    when not a whole number); other columns are dropped except ``keep``,
    which follow the enriched ones.
    """
    schema = schema or schemas.enriched_schema()
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.simpleString() == "bigint" and \
                dict(df.dtypes)[field.name] == "string":
            cols.append(to_long(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def occurrence_numbers(lines: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``occurrence``: the position of each line among identical lines of its file.

    Counted in line order from 1.  Hashes find the lines that occur more than once, and are stored, so
    Spark knows how few they are before it plans: other lines are number 1 and never shuffled.
    """
    spark, mark = lines.sparkSession, F.xxhash64("file_path", "line")
    path = work_dir(spark, "repeated-lines")
    lines.groupBy(mark.alias("_mark")).count().where("count > 1").select("_mark").write.parquet(path)
    repeated = spark.read.schema("_mark long").parquet(path)
    marked = lines.withColumn("_mark", mark)
    once = marked.join(repeated, "_mark", "left_anti").withColumn("occurrence", F.lit(1))
    return once.unionByName(_numbered_copies(marked.join(repeated, "_mark", "left_semi"), rows_per_bucket)).drop("_mark")


def _numbered_copies(lines: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Number lines that occur more than once.

    Copies of one line can be a large share
    of all rows, so no task sees a whole group of copies: lines are first
    numbered within fixed line-number buckets of at most ``rows_per_bucket``
    rows, and each bucket's offset is the running count of the group's
    earlier buckets (one row per bucket, a small window).
    """
    group = ["file_path", "line"]
    bucketed = lines.withColumn("_bucket", F.floor(F.col("line_no") / F.lit(rows_per_bucket)))
    local = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("line_no"))
    per_bucket = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (bucketed.withColumn("_local", local)
            .join(offsets.drop("_n"), [*group, "_bucket"])
            .withColumn("occurrence", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_bucket", "_local", "_offset"))


def add_lineage(lines: DataFrame, source: str | Column, loaded_at: dt.datetime | str,
                rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add file name, load time, source and a deterministic row id to data lines.

    The id is the SHA-256 of file path, line and the line's occurrence number
    among identical lines of its file (in line order), so reruns reproduce the
    ids while repeated lines in one file still get distinct ones.
    """
    numbered = occurrence_numbers(lines, rows_per_bucket)
    uid = F.sha2(F.concat_ws("\t", F.col("file_path"), F.col("line"),
                             F.col("occurrence").cast("string")), 256)
    return (numbered
            .withColumn("file_name", base_name("file_path"))
            .withColumn("insert_datetime", timefmt.utc_instant(loaded_at))
            .withColumn("source", F.lit(source) if isinstance(source, str) else source)
            .withColumn("uuid", uid)
            .drop("occurrence"))


def derive_event_time(df: DataFrame, offset_minutes_col: str | None = None) -> DataFrame:
    """Build the UTC request time and its event day from the layout's time fields.

    Uses ``date`` + ``time`` (UTC), a bracketed ``localtime`` with its own
    offset, or epoch ``timestamp`` seconds, whichever the frame has per row.
    With ``offset_minutes_col`` the site-clock time is also added as
    ``event_datetime``.  Unparseable times give nulls.
    """
    cols = set(df.columns)
    parsed = F.lit(None).cast("timestamp")
    if "timestamp" in cols:
        parsed = F.coalesce(timefmt.parse_epoch_seconds("timestamp"), parsed)
    if "localtime" in cols:
        parsed = F.coalesce(timefmt.parse_bracketed_time("localtime"), parsed)
    if "date" in cols and "time" in cols:
        parsed = F.coalesce(timefmt.parse_utc_date_time("date", "time"), parsed)
    out = df.withColumn("datetime", parsed).withColumn("event_date", timefmt.utc_day("datetime"))
    if offset_minutes_col:
        out = out.withColumn(
            "event_datetime",
            F.timestamp_micros(F.unix_micros("datetime")
                               + F.col(offset_minutes_col).cast("bigint") * 60_000_000))
    return out


def map_fields(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename second-format fields to the common names; byte counts become longs."""
    renames = schemas.SECOND_FORMAT_RENAMES if renames is None else renames
    out = df
    for old, new in renames.items():
        if old in out.columns:
            value = to_long(old) if new in ("bytes_in", "bytes_out") else F.col(old)
            out = out.withColumn(new, value)
            if old != new:
                out = out.drop(old)
    return out
