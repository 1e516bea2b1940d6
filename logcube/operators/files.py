"""File bookkeeping over listings of the landing areas.

A listing has one row per file seen: path, zone (``local`` spool, ``raw``
landed, ``enriched`` output, ``delta`` late rows), site, base name, size and
modification time.  The same path can be listed more than once; every
operator here first collapses a listing to distinct paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcube.functions.text import base_name

PROCESSED_SUFFIX = ".processed"


def file_manifest(listing: DataFrame, zones: Sequence[str] = ("local", "raw")) -> DataFrame:
    """Distinct paths below the given zones with base name, greatest size and latest time."""
    rows = listing.where(F.col("zone").isin(list(zones)))
    return (rows.groupBy("path")
            .agg(F.min("zone").alias("zone"), F.max("size_bytes").alias("size_bytes"),
                 F.max("modified_at").alias("modified_at"))
            .select("path", "zone", base_name("path").alias("file_name"), "size_bytes",
                    "modified_at"))


def new_files(listing: DataFrame, source_zone: str = "local", target_zone: str = "raw") -> DataFrame:
    """Per site, base names present in the source zone and absent from the target zone."""
    source = listing.where(F.col("zone") == source_zone).select("site", "file_name").distinct()
    target = listing.where(F.col("zone") == target_zone).select("site", "file_name")
    return source.join(target, ["site", "file_name"], "left_anti")


def batch_files(listing: DataFrame, zone: str, folder: str) -> DataFrame:
    """Distinct paths of one landed batch folder (such as ``rawdata/2024/03/05``)."""
    rows = listing.where((F.col("zone") == zone) & F.col("path").contains(f"/{folder}/"))
    return rows.select("path", "site", base_name("path").alias("file_name")).distinct()


def to_mark(batch: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Files of a batch not yet consumed, with the marker name each gets."""
    pending = batch.where(~F.col("file_name").endswith(PROCESSED_SUFFIX))
    if ledger is not None:
        pending = pending.join(ledger.select("path"), "path", "left_anti")
    return pending.withColumn("marked_name", F.concat("file_name", F.lit(PROCESSED_SUFFIX)))


def stage_metrics(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Files, bytes and (for landed raw files) lines per site and zone."""
    per_path = (listing.groupBy("site", "zone", "path")
                .agg(F.max("size_bytes").alias("size_bytes")))
    per_zone = (per_path.groupBy("site", "zone")
                .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                     F.sum("size_bytes").cast("bigint").alias("bytes")))
    raw_paths = per_path.where(F.col("zone") == "raw").select("site", F.col("path").alias("file_path"))
    raw_lines = (lines.join(raw_paths, ["site", "file_path"], "left_semi")
                 .groupBy("site").agg(F.count(F.lit(1)).cast("bigint").alias("_lines"))
                 .withColumn("zone", F.lit("raw")))
    return (per_zone.join(raw_lines, ["site", "zone"], "left")
            .select("site", "zone", "files", "bytes",
                    F.when(F.col("zone") == "raw",
                           F.coalesce("_lines", F.lit(0).cast("bigint"))).alias("lines")))


def changed_redeliveries(lines: DataFrame) -> DataFrame:
    """Each redelivered file compared, line by line but in any order, with the delivery before it.

    Files of one site with the same name, a final ``.processed`` aside, are deliveries of one file.
    ``added`` and ``missing`` count lines by how often they occur.  Checksums that don't depend on the
    order settle equal deliveries; only lines of the others are compared.
    """
    marks = [F.sum(F.xxhash64(*seed, "line").cast("decimal(38,0)")).alias(name) for seed, name in (([], "one"), ([F.lit(1)], "two"))]
    files = lines.groupBy("file_path", "site", "arrival_date").agg(F.struct(F.count("*").alias("lines"), *marks).alias("content"))
    name = F.regexp_replace(base_name("file_path"), r"\.processed$", "")
    one_file = Window.partitionBy("site", "name").orderBy("arrival_date", "file_path")
    pairs = files.withColumn("name", name).withColumn("earlier", F.lag(F.struct("file_path", "content")).over(one_file)).where(
        "earlier is not null").select("file_path", "site", F.col("earlier.file_path").alias("earlier_path"),
                                      F.col("content").eqNullSafe(F.col("earlier.content")).alias("same"))
    unlike = pairs.where("not same")
    # A delivery can stand on both sides: compared with the one before it, and with the one after.
    sides = unlike.select("file_path", F.col("file_path").alias("pair"), F.lit(1).alias("sign")).union(
        unlike.select("earlier_path", "file_path", F.lit(-1)))
    by_line = lines.select("file_path", "line").join(sides, "file_path").groupBy("pair", "line").agg(F.sum("sign").alias("more"))
    found = by_line.groupBy("pair").agg(F.sum(F.greatest("more", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("missing"))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "missing")]
    verdict = F.when((F.col("added") == 0) & (F.col("missing") == 0), "equal").when(F.col("missing") == 0, "longer").otherwise("changed")
    return pairs.join(found, F.col("file_path") == F.col("pair"), "left").select("file_path", "site", "earlier_path", *counted).select(
        "file_path", "site", "earlier_path", verdict.alias("verdict"), "added", "missing")
