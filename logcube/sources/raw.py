"""Raw proxy log scans: lines to named string fields in each site's layout.

A raw line table has one row per line of a landed file (``file_path``,
``line_no``, ``line``, plus ``site`` and ``arrival_date``).  Lines are split
with :func:`logcube.functions.fields.split_fields`; a data line whose field
count differs from its layout's is *malformed*, flagged and kept, with every
field column null.

Sites choose their layout through their configuration row: ``new_schema``
forces BASIC_B_V3 (and beats padding), otherwise the configured layout name
(trimmed) is used, padded with a blank field before ``sc_status`` when
``magic_space`` is set.  The configuration table holds one row per site, so
joining it to the lines is a broadcast join Spark picks from its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from logcube import schemas
from logcube.functions.fields import (field_at, field_values, is_comment, is_data_line, is_empty,
                                      split_fields)
from logcube.functions.text import base_name, strip


def layout_fields(layout: str, pad: bool = False) -> list[str]:
    """Field names of a layout, with the blank pad field when ``pad``."""
    try:
        fields = schemas.LAYOUTS[layout.strip()]
    except KeyError as exc:
        raise ValueError(f"unknown layout {layout!r}") from exc
    return schemas.padded(fields) if pad else list(fields)


def _field_count() -> Column:
    """Number of fields of a row's ``layout``, with the blank pad field where ``padded``."""
    count = F.lit(None).cast("int")
    for name, fields in schemas.LAYOUTS.items():
        count = F.when(F.col("layout") == name, F.lit(len(fields)) + F.col("padded").cast("int")).otherwise(count)
    return count


def resolve_site_layouts(site_config: DataFrame, active_only: bool = True) -> DataFrame:
    """Per site: resolved layout name, padding, and expected field count.

    Columns: site, source, layout, padded, n_fields, utc_offset_minutes, active.
    """
    cfg = site_config
    if active_only:
        cfg = cfg.where(F.col("active"))
    name = F.when(F.col("new_schema"), F.lit(schemas.NEW_SCHEMA_LAYOUT)).otherwise(
        F.trim(F.col("layout")))
    pad = F.coalesce(~F.col("new_schema") & F.col("magic_space"), F.lit(False))
    resolved = cfg.select(
        F.trim("site").alias("site"), "source", name.alias("layout"), pad.alias("padded"),
        "utc_offset_minutes", "active")
    return resolved.withColumn("n_fields", _field_count())


def route_by_file_name(classified: DataFrame,
                       rules: Iterable[tuple[str, str, str, bool]]) -> DataFrame:
    """Override the site layout for files whose base name matches a pattern.

    ``rules`` are (site, file-name regular expression, layout, padded); the
    first matching rule wins and other files keep their site's layout.  The
    rules become one conditional expression, so no join is needed, and the
    malformed flag is recomputed against the routed layout.
    """
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    layout, padded = F.col("layout"), F.col("padded")
    for site, pattern, rule_layout, rule_pad in reversed(list(rules)):
        layout_fields(rule_layout, rule_pad)
        hit = (F.col("site") == site) & name.rlike(pattern)
        layout = F.when(hit, F.lit(rule_layout)).otherwise(layout)
        padded = F.when(hit, F.lit(rule_pad)).otherwise(padded)
    routed = classified.withColumn("layout", layout).withColumn("padded", padded)
    return (routed.withColumn("n_fields", _field_count())
            .withColumn("malformed", F.when(F.col("kind") == "data",
                                            F.size("tokens") != F.col("n_fields"))))


def _position(name: str, layout_col: Column, padded_col: Column) -> Column:
    """0-based position of field ``name`` in the row's layout; null if absent."""
    pos = F.lit(None).cast("int")
    for lname, fields in schemas.LAYOUTS.items():
        for pad in (False, True):
            if pad and "sc_status" not in fields:
                continue
            names = schemas.padded(fields) if pad else fields
            if name in names:
                pos = F.when((layout_col == lname) & (padded_col == F.lit(pad)),
                             F.lit(names.index(name))).otherwise(pos)
    return pos


def _split_lines(lines: DataFrame) -> DataFrame:
    """Add kind, tokens, values and malformed to lines that know their layout."""
    kind = (F.when(is_empty("line"), F.lit("empty"))
            .when(is_comment("line"), F.lit("comment"))
            .otherwise(F.lit("data")))
    tokens = F.when(is_data_line("line"), split_fields("line"))
    return (lines
            .withColumn("kind", kind)
            .withColumn("tokens", tokens)
            .withColumn("values", field_values(F.col("tokens")))
            .withColumn("malformed", F.when(F.col("kind") == "data",
                                            F.size("tokens") != F.col("n_fields"))))


def route_by_patterns(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify lines of sites whose files mix layouts, each file by its base name.

    ``rules`` has one row per site: its layout, and lists of name parts of files that use the
    newest layout (``new_schema``, which wins) or have the blank field (``magic_space``).
    """
    def named_in(patterns: str) -> Column:
        found = F.exists(patterns, lambda p: (strip(p) != "") & F.contains(base_name("file_path"), strip(p)))
        return F.coalesce(found, F.lit(False))

    per_site = rules.select("site", F.trim("layout").alias("_base"), "new_schema", "magic_space")
    newest = named_in("new_schema")
    routed = lines.join(per_site, "site").select(
        *lines.columns, F.when(newest, F.lit(schemas.NEW_SCHEMA_LAYOUT)).otherwise(F.col("_base")).alias("layout"),
        (~newest & named_in("magic_space")).alias("padded"))
    return _split_lines(routed.withColumn("n_fields", _field_count()))


def classify_lines(lines: DataFrame, site_layouts: DataFrame) -> DataFrame:
    """Join lines to their site's layout and classify them.

    Adds: site_source, layout, padded, n_fields, utc_offset_minutes, kind ('comment', 'empty' or
    'data'), tokens (the raw fields, data lines only), values (all fields cleaned; Spark
    computes it only for jobs that read it) and malformed.
    Lines of sites missing from ``site_layouts`` are dropped (inner join).
    """
    layouts = site_layouts.select("site", F.col("source").alias("site_source"), "layout",
                                  "padded", "n_fields", "utc_offset_minutes")
    joined = lines.join(layouts, on="site", how="inner")
    return _split_lines(joined)


def extract_fields(classified: DataFrame, names: Iterable[str]) -> list[Column]:
    """Columns for ``names`` found by position in each row's layout.

    Null for malformed lines and for fields the row's layout lacks.  Fields index
    one cleaned array per line, which keeps the generated code small.
    """
    cols = []
    for name in names:
        pos = _position(name, F.col("layout"), F.col("padded"))
        cols.append(F.when(~F.col("malformed"), F.get(F.col("values"), pos)).alias(name))
    return cols


def scan_logs(lines: DataFrame, layout: str, pad: bool = False) -> DataFrame:
    """Read raw lines in one given layout into named string columns.

    One row per data line (comment and empty lines give none), with
    ``file_path``, ``line_no``, the layout's fields in order (the pad field
    dropped) and ``malformed``.  Malformed lines keep their row with null fields.
    """
    fields = layout_fields(layout, pad)
    data = lines.where(is_data_line("line"))
    tokens = data.withColumn("tokens", split_fields("line"))
    tokens = tokens.withColumn("malformed", F.size("tokens") != F.lit(len(fields)))
    named = [F.when(~F.col("malformed"), field_at(F.col("tokens"), i)).alias(n)
             for i, n in enumerate(fields) if n != schemas.PAD_FIELD]
    return tokens.select("file_path", "line_no", *named, "malformed")


def scan_versioned_logs(lines: DataFrame, site_config: DataFrame,
                        names: Iterable[str]) -> DataFrame:
    """Read every active site's data lines, each in its resolved layout.

    Returns file_path, line_no, site, arrival_date (when present), layout,
    malformed and the requested common fields, found by position per layout.
    """
    classified = classify_lines(lines, resolve_site_layouts(site_config))
    data = classified.where(F.col("kind") == "data")
    keep = [c for c in ("file_path", "line_no", "site", "arrival_date") if c in lines.columns]
    return data.select(*keep, "layout", "malformed", *extract_fields(data, names))


def file_lines(reader: DataFrameReader | DataStreamReader, paths: list[str] | str) -> DataFrame:
    """Lines of text files with the file and the block of it that they were read from."""
    return reader.format("text").option("lineSep", "\n").load(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", "\r$", "").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``block`` by ``line_no``, the line's number in its file from 1.

    A task reads a block's lines in order, so a line's number is its place in the block plus the
    lines of the blocks before.  No file has to fit into one task.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "file_path", "block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return placed.join(blocks, ["file_path", "block"]).withColumn("line_no", number.cast("int")).select(
        *[c for c in lines.columns if c != "block"], "line_no")


def read_raw_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read landed raw files (plain or gzip) into a line table: file_path, line_no, line."""
    return number_lines(file_lines(spark.read, paths)).select("file_path", "line_no", "line")
