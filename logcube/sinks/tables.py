"""Partitioned writes: landing zone, enriched text, keyed table, side tables.

Every write that replaces data uses dynamic partition overwrite, so a rerun
replaces exactly the partitions it writes and leaves the rest alone.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcube import schemas
from logcube.operators.reports import newest_per_key
from logcube.session import read_parquet

# Text rendering of values in the enriched interchange files.
NULL_TOKEN = r"\N"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _overwrite(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the written partitions only.

    The ``rebalance`` hint shuffles rows by their partition values so each
    output folder gets few, well-sized files; AQE splits partitions that come
    out skewed (a hot site-day) and merges small ones.
    """
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


# --- landing zone --------------------------------------------------------------------------


def land_raw(lines: DataFrame, path: str, site: str, arrival_date: str | dt.date) -> None:
    """Load one site-day of raw lines into the landing zone, replacing only that site-day."""
    day = dt.date.fromisoformat(arrival_date) if isinstance(arrival_date, str) else arrival_date
    batch = (lines.where((F.col("site") == site) & (F.col("arrival_date") == F.lit(day)))
             .select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA.fields]))
    # A static overwrite of the site-day's own folder, so a rerun without lines empties it.
    (batch.drop("site", "arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/site={site}/arrival_date={day}"))


LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("arrival_date", T.DateType())])


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing zone's lines (empty when nothing has landed yet)."""
    return read_parquet(spark, path, LANDING_SCHEMA)


# --- enriched text ---------------------------------------------------------------------------


def _escape(c: Column) -> Column:
    """Backslash-escape a value so tabs and newlines cannot break a row."""
    s = F.regexp_replace(c, r"\\", r"\\\\")
    s = F.regexp_replace(s, "\t", r"\\t")
    s = F.regexp_replace(s, "\n", r"\\n")
    s = F.regexp_replace(s, "\u0000", r"\\0")
    return F.regexp_replace(s, "\r", r"\\r")


def _unescape(c: Column) -> Column:
    """Inverse of :func:`_escape`; the null token reads back as null."""
    def plain(part: Column) -> Column:
        for mark, char in ((r"\\t", "\t"), (r"\\n", "\n"), (r"\\r", "\r"), (r"\\0", "\u0000")):
            part = F.regexp_replace(part, mark, char)
        return part

    # Between escaped backslashes every backslash starts another escape.
    parts = F.transform(F.split(c, r"\\\\", -1), plain)
    return F.when(c != F.lit(NULL_TOKEN), F.array_join(parts, "\\"))


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def to_tsv_line(schema: T.StructType) -> Column:
    """One headerless, unquoted, tab-separated line per row.

    The escape runs as one lambda over the row's fields, so the generated
    code stays small however wide the row is.
    """
    fields = F.array(*[_as_text(f) for f in schema.fields])
    return F.array_join(F.transform(fields, _escape), "\t", NULL_TOKEN)


def from_tsv_lines(lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse tab-separated ``value`` lines back into typed columns."""
    parts = F.transform(F.split(F.col("value"), "\t", -1), _unescape)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_parts"), F.lit(i))
        if isinstance(f.dataType, T.TimestampType):
            val = F.try_to_timestamp(raw, F.lit(TIMESTAMP_TEXT))
        elif isinstance(f.dataType, T.StringType):
            val = raw
        else:
            val = raw.try_cast(f.dataType)
        cols.append(val.alias(f.name))
    return lines.withColumn("_parts", parts).select(*cols, *keep)


def write_enriched_text(df: DataFrame, path: str,
                        partition_cols: Sequence[str] = ("site", "arrival_date", "date")) -> None:
    """Write enriched rows as tab-separated text, partitioned by site, arrival day and event folder.

    Only the partitions written are replaced on a rerun.  Values are escaped
    (backslash, tab, newline, carriage return) so every row stays one line.
    """
    body = [c for c in schemas.ENRICHED_COLUMNS if c not in partition_cols]
    schema = T.StructType([f for f in df.select(*body).schema.fields])
    rendered = df.select(to_tsv_line(schema).alias("value"), *partition_cols)
    _overwrite(rendered, path, partition_cols, fmt="text")


def read_enriched_text(spark: SparkSession, path: str,
                       partition_cols: Sequence[str] = ("site", "arrival_date", "date"),
                       arrival_days: Sequence[str | dt.date] | None = None) -> DataFrame:
    """Read enriched text back with the enriched types and column order, ``datetime`` as the time column.

    ``arrival_days`` restricts the read to those arrival partitions (pruned at listing).
    """
    full = schemas.enriched_schema(with_partitions=True)
    body = T.StructType([f for f in full.fields if f.name not in partition_cols])
    known = {f.name: f for f in full.fields}
    part_fields = [known.get(c, T.StructField(c, T.StringType())) for c in partition_cols]
    read_schema = T.StructType([T.StructField("value", T.StringType())] + part_fields)
    lines = spark.read.schema(read_schema).text(path)
    if arrival_days is not None:
        days = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in arrival_days]
        lines = lines.where(F.col("arrival_date").isin(days))
    parsed = from_tsv_lines(lines, body, keep=list(partition_cols))
    order = [c for c in schemas.ENRICHED_COLUMNS + schemas.ENRICHED_PARTITION_COLUMNS
             if c in parsed.columns]
    return parsed.select(*order, *[c for c in parsed.columns if c not in order])


# --- keyed table ----------------------------------------------------------------------------


BUCKETS = 32


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def split_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of ``;``-separated text as arrays: order, case, spaces and empty entries stay, null stays null."""
    return df.withColumns({c: F.split(c, ";", -1) for c in columns})


def bulk_upsert(batch: DataFrame, path: str, key: str = "uuid") -> None:
    """Add rows to a keyed Parquet table, creating it if absent.

    The table lies in hash buckets of the key.  A load writes its own rows only.  :func:`read_keyed`
    takes one row per key, so loading the same rows again changes nothing for readers;
    :func:`compact_keyed` drops the rows they no longer see.
    """
    rows = batch.withColumn("loaded_at", F.lit(time.time_ns())).withColumn("bucket", _bucket(key))
    rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(path)


def read_keyed(spark: SparkSession, path: str, key: str = "uuid", order_col: str = "arrival_date",
               ids: DataFrame | None = None) -> DataFrame:
    """One row per key: the greatest ``order_col``, and of those the last loaded.

    With ``ids``, a frame that has the key column, only records of these keys: other buckets are never
    read.  Unknown and repeated ids add nothing.
    """
    rows = spark.read.parquet(path)
    if ids is not None:
        # At most one entry per bucket, which prunes the folders of the others.
        wanted = [r.bucket for r in ids.select(_bucket(key).alias("bucket")).distinct().collect()]
        rows = rows.where(F.col("bucket").isin(wanted)).join(ids.select(key), key, "left_semi")
    return newest_per_key(rows, key, [F.desc(order_col), F.desc("loaded_at")]).drop("loaded_at", "bucket")


def compact_keyed(spark: SparkSession, path: str, new_path: str, key: str = "uuid", order_col: str = "arrival_date") -> None:
    """Write the current rows of a keyed table as a new one."""
    bulk_upsert(read_keyed(spark, path, key, order_col), new_path, key)


# --- messages -------------------------------------------------------------------------------


def to_messages(df: DataFrame, key: str = "uuid") -> DataFrame:
    """One (key, value) message per row: the key column and the row as a JSON object."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def publish_records(df: DataFrame, sink: str, key: str = "uuid", topic: str | None = None,
                    kafka_servers: str | None = None) -> None:
    """Send rows as keyed JSON messages to a Kafka topic, or append them to a file sink."""
    messages = to_messages(df, key)
    if kafka_servers and topic:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(sink)


# --- generic partitioned side tables --------------------------------------------------------


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the given partitions of a Parquet side table (delta, quarantine, IP lookup)."""
    _overwrite(df, path, partition_cols)


def append_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = out.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
