"""Finding out which layout a raw file has, by the shape of its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions.fields import is_data_line, split_fields
from logcube.operators.reports import newest_per_key
from logcube.sources.raw import resolve_site_layouts

#: What the first field of each layout looks like; such lines may have the blank pad field unless noted.
FIRST_FIELDS = {"date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "localtime": r"^\[.*\]$", "timestamp": r"^-?[0-9]+(\.[0-9]+)?$"}
NEVER_PADDED = (schemas.NEW_SCHEMA_LAYOUT, "BASIC_V")


def _shapes() -> dict[tuple[str, int], tuple[str, bool]]:
    """The layout and padding that a first field and a number of fields stand for."""
    shapes = {}
    for layout, fields in schemas.LAYOUTS.items():
        for padded in (False,) if layout in NEVER_PADDED else (False, True):
            shapes[fields[0], len(fields) + padded] = layout, padded
    return shapes


def infer_layouts(lines: DataFrame) -> DataFrame:
    """``file_path, site, layout, padded, lines, fitting`` for every file with data lines.

    The layout is the one that most data lines fit in number of fields and shape of the first; of
    equal ones that with more fields.  Layout and padding are null if no line fits any.
    """
    fields = split_fields("line")
    bare = F.regexp_replace(F.element_at("_fields", 1), '^"(.*)"$', "$1")
    kind = F.lit(None).cast("string")
    for name, pattern in FIRST_FIELDS.items():
        kind = F.when(bare.rlike(pattern), name).otherwise(kind)
    layout, padded = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for (first, count), (name, pad) in _shapes().items():
        fits = (F.col("kind") == first) & (F.col("count") == count)
        layout, padded = F.when(fits, name).otherwise(layout), F.when(fits, pad).otherwise(padded)
    shapes = lines.where(is_data_line("line")).withColumn("_fields", fields).groupBy(
        "file_path", "site", kind.alias("kind"), F.size("_fields").alias("count")).agg(F.count("*").alias("n"))
    fitted = shapes.withColumn("layout", layout).withColumn("padded", padded).withColumn("fitting", F.when(F.col("layout").isNotNull(), F.col("n")).otherwise(0))
    best = F.max_by(F.struct("layout", "padded", "fitting"), F.struct("fitting", "count")).alias("best")
    return fitted.groupBy("file_path", "site").agg(best, F.sum("n").alias("lines")).select(
        "file_path", "site", "best.layout", "best.padded", "lines", "best.fitting")


def configured_layouts(site_config: DataFrame, layout_rules: DataFrame) -> DataFrame:
    """``site, configured, configured_padded`` of all sites, active or not; file-name patterns don't count."""
    known = resolve_site_layouts(site_config, active_only=False).select("site", "layout", "padded")
    rules = layout_rules.select("site", F.trim("layout"), F.lit(False))
    return newest_per_key(known.union(rules).toDF("site", "configured", "configured_padded"), "site", [F.col("configured")])


def as_configured() -> Column:
    """Whether a file has its site's layout; false where either is unknown."""
    return F.coalesce((F.col("layout") == F.col("configured")) & (F.col("padded") == F.col("configured_padded")), F.lit(False))
