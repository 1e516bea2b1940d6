"""Reading enriched files that others wrote as plain tab-separated text.

Such lines have no header, quotes or escapes: the 68 enriched columns in order, empty for null.  Of
all columns only the user agent is free text, so tabs beyond the 67 that part the columns are its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logcube import schemas
from logcube.functions.text import to_long

TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
WIDTH = len(schemas.ENRICHED_COLUMNS)
FREE_TEXT = schemas.ENRICHED_COLUMNS.index("cs_user_agent")


def _aligned(line: Column) -> Column:
    """A line's values, one per column; null when it has too few."""
    parts = F.split(line, "\t", -1)
    more = F.size(parts) - WIDTH
    agent = F.array_join(F.slice(parts, F.lit(FREE_TEXT + 1), more + 1), "\t")
    return F.when(more >= 0, F.concat(
        F.slice(parts, 1, FREE_TEXT), F.array(agent), F.slice(parts, more + FREE_TEXT + 2, F.lit(WIDTH - FREE_TEXT - 1))))


def parse_enriched_lines(lines: DataFrame) -> DataFrame:
    """``file_path, arrival_date, line_no, line`` rows with the typed columns as ``row`` and a ``reason``.

    ``reason`` is null for good lines.  Others are ``too few columns``, ``no uuid``, or name the first
    column whose value isn't a whole number or time.
    """
    split = lines.withColumn("_values", _aligned(F.col("line")))
    columns, unread = [], F.lit(None).cast("string")
    for i, field in reversed(list(enumerate(schemas.enriched_schema().fields))):
        text = F.get("_values", F.lit(i))
        value = F.when(text != "", text)
        if field.name in schemas.ENRICHED_LONG_COLUMNS | schemas.ENRICHED_TIMESTAMP_COLUMNS:
            value = to_long(value) if field.name in schemas.ENRICHED_LONG_COLUMNS else F.try_to_timestamp(value, F.lit(TIME))
            unread = F.when((text != "") & value.isNull(), field.name).otherwise(unread)
        columns.insert(0, value.alias(field.name))
    uuid = F.get("_values", F.lit(schemas.ENRICHED_COLUMNS.index("uuid")))
    reason = F.when(F.col("_values").isNull(), "too few columns").when(uuid == "", "no uuid").otherwise(unread)
    return split.select(*lines.columns, F.struct(*columns).alias("row"), reason.alias("reason"))
