"""Structured Streaming versions of the intake, routing and rollup jobs.

Each job reads a Parquet table as a file stream, so every input file is taken
once and the source's checkpoint remembers which files are done; a restart
resumes where it stopped.  Outputs are made exactly-once in one of two ways:

* stateless row outputs go to Spark's file sink, whose own commit log makes a
  replayed batch invisible;
* aggregates are written by ``foreachBatch`` into a folder per micro-batch id
  with overwrite, so a retried batch replaces its own earlier attempt, or
  merged into the stored rollup under the batch id, which the store records
  per day and never applies twice.

Event-time watermarks are not used: lateness here is measured from each
row's arrival day (a row is late when dated more than the lookback before it),
never from the newest time seen, so the result does not depend on the order
in which files arrive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logcube import schemas
from logcube.functions import timefmt
from logcube.operators import late as late_ops
from logcube.operators.reports import ip_lookup
from logcube.session import is_file, read_parquet
from logcube.sinks import rollup_store
from logcube.sources.raw import classify_lines, file_lines, number_lines, resolve_site_layouts


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of newly arriving files, with the table's own schema.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# <root>/<site>/rawdata/YYYY/MM/DD/<file>
_RAW_PATH = r"/([^/]+)/rawdata/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"


def raw_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of raw files as they land below ``root`` (plain or gzip).

    The site and arrival day come from the ``<site>/rawdata/YYYY/MM/DD`` folders of the path.
    Columns: file_path, block, line, site, arrival_date; a job numbers the lines of each micro-batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    day = F.concat_ws("-", *[F.regexp_extract("file_path", _RAW_PATH, i) for i in (2, 3, 4)])
    return file_lines(reader, root).select(
        "*", F.regexp_extract("file_path", _RAW_PATH, 1).alias("site"),
        F.try_to_date(day, "yyyy-MM-dd").alias("arrival_date"))


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _per_batch_writer(out_path: str, build: Callable[[DataFrame, int], DataFrame],
                      partition_cols: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch body writing ``build(batch)`` into ``out_path/batch_id=N``, replacing any earlier attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = build(batch, batch_id).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *partition_cols).parquet(out_path))
    return write


# --- raw intake ------------------------------------------------------------------------------


def stream_ingest_raw(spark: SparkSession, lines: DataFrame, site_config: DataFrame,
                      out_path: str, quarantine_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Count each raw file's data, malformed and comment lines as files stream in.

    Per micro-batch, per-file counts land in ``out_path`` and malformed lines
    in ``quarantine_path`` (with file path and line number).  Read the
    final counts with :func:`read_ingest_counts`.

    Split lines take many times the room of stored ones, so none are held:
    lines are split once, to find the malformed ones, which are then counted
    where they were put aside.
    """
    layouts = resolve_site_layouts(site_config)
    file = ("file_path", "site", "arrival_date")

    def body(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch) if "block" in batch.columns else batch
        bad = classify_lines(numbered, layouts).where(F.col("malformed")).select(
            "file_path", "line_no", "site", "arrival_date", "line")
        # Written as a whole, so that a retry without malformed lines replaces an attempt that had some.
        aside = f"{quarantine_path}/batch_id={batch_id}"
        bad.write.mode("overwrite").parquet(aside)
        malformed = spark.read.schema(bad.schema).parquet(aside).select(*file, F.lit("malformed").alias("kind"))
        kinds = classify_lines(batch, layouts).select(*file, "kind").unionByName(malformed)
        counts = kinds.groupBy(*file).agg(*[
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in (("data", "data_lines"), ("malformed", "malformed"), ("comment", "comment_lines"))])
        _per_batch_writer(out_path, lambda b, i: b)(counts, batch_id)

    return _run(lines.writeStream.foreachBatch(body), checkpoint, available_now)


INGEST_COUNTS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("arrival_date", T.DateType()), T.StructField("data_lines", T.LongType()),
    T.StructField("malformed", T.LongType()), T.StructField("comment_lines", T.LongType()),
    T.StructField("batch_id", T.LongType())])

IP_PARTIALS_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("c_ip", T.StringType()), T.StructField("user", T.StringType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
    T.StructField("hits", T.LongType()), T.StructField("batch_id", T.LongType())])


def read_ingest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Final per-file counts: the sum over all micro-batches."""
    parts = read_parquet(spark, out_path, INGEST_COUNTS_SCHEMA)
    return (parts.groupBy("file_path", "site", "arrival_date")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("data_lines", "malformed", "comment_lines")]))


# --- late routing ----------------------------------------------------------------------------


def _late_rows(enriched: DataFrame, lookback: int) -> DataFrame:
    day = timefmt.utc_day("datetime")
    return (enriched.where(late_ops.is_late(day, F.col("arrival_date"), lookback))
            .withColumn("event_date", day))


def late_rows_schema(enriched: DataFrame, lookback: int = late_ops.DEFAULT_LOOKBACK):
    """Schema of the delta table :func:`stream_route_late` writes."""
    return _late_rows(enriched, lookback).schema


def stream_route_late(enriched: DataFrame, delta_path: str, checkpoint: str,
                      lookback: int = late_ops.DEFAULT_LOOKBACK,
                      available_now: bool = True) -> StreamingQuery:
    """Divert rows too late for the lookback into a delta table partitioned by arrival day."""
    late = _late_rows(enriched, lookback)
    writer = (late.writeStream.format("parquet").partitionBy("arrival_date")
              .option("path", delta_path).outputMode("append"))
    return _run(writer, checkpoint, available_now)


# --- rollup ---------------------------------------------------------------------------------


def stream_rollup(spark: SparkSession, enriched: DataFrame, store_path: str, checkpoint: str,
                  lookback: int = late_ops.DEFAULT_LOOKBACK,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the stored daily rollup current as enriched rows stream in.

    Rows dated more than the lookback before their arrival day are left out
    (future-dated rows are kept).  Each micro-batch writes its own partial sums
    under its batch id, so a retried batch is never counted twice, and the
    33-dimension groups never enter streaming state.  Readers add them up;
    :func:`logcube.sinks.rollup_store.compact_days` does so for good.
    """
    day = timefmt.utc_day("datetime")
    keep = F.col("datetime").isNotNull() & ~late_ops.is_late(day, F.col("arrival_date"), lookback)
    rows = enriched.where(keep).select(*schemas.ROLLUP_DIMENSIONS, "datetime", "sc_bytes", "cs_bytes")
    # Batch ids are named by the checkpoint, so restarts reuse them and two
    # streams feeding one store never share one.
    run_id = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def body(batch: DataFrame, batch_id: int) -> None:
        rollup_store.merge_batch(spark, store_path, batch, f"stream-{run_id}-{batch_id}",
                                 only_stored_days=False)

    return _run(rows.writeStream.foreachBatch(body), checkpoint, available_now)


# --- site traffic ----------------------------------------------------------------------------

TRAFFIC = ("requests", "sc_bytes", "cs_bytes", "late")
TRAFFIC_SCHEMA = "site string, day date, " + ", ".join(f"{c} long" for c in TRAFFIC) + ", batch_id long"


def stream_site_traffic(enriched: DataFrame, out_path: str, checkpoint: str, lookback: int = late_ops.DEFAULT_LOOKBACK,
                        available_now: bool = True) -> StreamingQuery:
    """Keep requests and bytes per site and event day current; rows too late for the lookback count apart.

    The running totals are streaming state: one entry per site and day, few enough to keep for good,
    so no row is ever too old for it.  Each micro-batch writes the totals that it changed.
    """
    day = timefmt.utc_day("datetime")
    late = late_ops.is_late(day, F.col("arrival_date"), lookback)
    on_time = lambda value: F.coalesce(F.sum(F.when(~late, value)), F.lit(0)).cast("long")
    totals = enriched.where(F.col("datetime").isNotNull()).groupBy("site", day.alias("day")).agg(
        on_time(F.lit(1)).alias("requests"), on_time(F.col("sc_bytes")).alias("sc_bytes"), on_time(F.col("cs_bytes")).alias("cs_bytes"),
        F.count_if(late).alias("late"))
    return _run(totals.writeStream.outputMode("update").foreachBatch(_per_batch_writer(out_path, lambda b, i: b)), checkpoint, available_now)


def read_site_traffic(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest totals of every site and day."""
    newest = F.max_by(F.struct(*TRAFFIC), "batch_id").alias("of")
    return read_parquet(spark, out_path, TRAFFIC_SCHEMA).groupBy("site", "day").agg(newest).select("site", "day", "of.*")


# --- IP side table ---------------------------------------------------------------------------


def stream_ip_lookup(spark: SparkSession, enriched: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the client-address side table current as enriched rows stream in."""
    rows = enriched.select("site", "datetime", "c_ip", "cs_username")

    def body(batch: DataFrame, batch_id: int) -> None:
        _per_batch_writer(out_path, lambda b, i: ip_lookup(b))(batch, batch_id)

    return _run(rows.writeStream.foreachBatch(body), checkpoint, available_now)


def read_ip_lookup(spark: SparkSession, out_path: str) -> DataFrame:
    """Final side table: per-batch partials merged (min, max, sum)."""
    parts = read_parquet(spark, out_path, IP_PARTIALS_SCHEMA)
    return (parts.groupBy("site", "day", "c_ip", "user")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("hits").cast("bigint").alias("hits")))
