"""Jobs on enriched text files, which send requests again with corrected values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube import schemas
from logcube.operators.reports import newest_per_key
from logcube.session import work_dir
from logcube.sinks import daily_totals
from logcube.sinks.tables import append_table
from logcube.sources.enriched_text import FREE_TEXT, WIDTH, parse_enriched_lines
from logcube.sources.tables import ENRICHED_TEXT, read_table


def import_enriched_text(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every request of the enriched text files, typed, in its newest correction.

    Lines that can't be read go to ``quarantine`` with their reason.  Of a request's lines the latest
    arrival day wins, then the latest load time, file and line.
    """
    parsed = parse_enriched_lines(read_table(spark, tables_dir, ENRICHED_TEXT))
    append_table(parsed.where("reason is not null").drop("row"), quarantine or work_dir(spark, "unread-text"))
    good = parsed.where("reason is null").select(F.col("row.uuid").alias("_uuid"), "arrival_date", "file_path", "line_no", "row")
    newest = newest_per_key(good, "_uuid", [F.desc("arrival_date"), F.desc_nulls_last("row.insert_datetime"), F.desc("file_path"), F.desc("line_no")])
    return newest.select("row.*", "arrival_date")


def correct_daily_totals(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the enriched text files day by day into stored daily totals; what each load changed."""
    path = store or work_dir(spark, "daily-totals")
    good = parse_enriched_lines(read_table(spark, tables_dir, ENRICHED_TEXT)).where("reason is null")
    daily_totals.add_loads(good.select("arrival_date", F.col("file_path").alias("text_path"), "line_no", *[
        f"row.{c}" for c in ("uuid", "insert_datetime", "datetime", "sc_bytes", "cs_bytes")]), path)
    return daily_totals.read_changes(spark, path)


# --- DuckDB statements of the same jobs, used by the tests ---------------------------------------


def _value(name: str, at: int) -> str:
    """A column's text in ``v``, the parts of a line, of which ``more`` belong to the user agent."""
    text = f"v[{at + 1}]" if at < FREE_TEXT else f"array_to_string(v[{at + 1}:{at + 1}+more], chr(9))" if at == FREE_TEXT else f"v[{at + 1}+more]"
    text = f"nullif({text}, '')"
    if name in schemas.ENRICHED_LONG_COLUMNS:
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"
    if name in schemas.ENRICHED_TIMESTAMP_COLUMNS:
        return f"try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%gZ')"
    return text


_TYPED = schemas.ENRICHED_LONG_COLUMNS | schemas.ENRICHED_TIMESTAMP_COLUMNS
_READ = f"""
SELECT {', '.join(f'{_value(c, i)} AS {c}' for i, c in enumerate(schemas.ENRICHED_COLUMNS))}, arrival_date, text_path, line_no
FROM (SELECT *, file_path AS text_path, string_split(line, chr(9)) AS v, len(string_split(line, chr(9))) - {WIDTH} AS more
      FROM enriched_text)
WHERE more >= 0 AND v[{schemas.ENRICHED_COLUMNS.index('uuid') + 1}+more] != '' AND {' AND '.join(
    f"(v[{i + 1}{'+more' if i > FREE_TEXT else ''}] = '' OR ({_value(c, i)}) IS NOT NULL)"
    for i, c in enumerate(schemas.ENRICHED_COLUMNS) if c in _TYPED)}
"""

IMPORT_ENRICHED_TEXT_SQL = f"""
SELECT * EXCLUDE (text_path, line_no) FROM ({_READ})
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY arrival_date DESC, insert_datetime DESC NULLS LAST, text_path DESC, line_no DESC) = 1
"""

CORRECT_DAILY_TOTALS_SQL = f"""
WITH versions AS (
  SELECT uuid, arrival_date, CAST(datetime AS DATE) AS day, coalesce(sc_bytes, 0) AS sc, coalesce(cs_bytes, 0) AS cs FROM ({_READ})
  QUALIFY row_number() OVER (PARTITION BY uuid, arrival_date ORDER BY insert_datetime DESC NULLS LAST, text_path DESC, line_no DESC) = 1),
effects AS (
  SELECT arrival_date, day, 1 AS n, sc, cs FROM versions UNION ALL
  SELECT arrival_date, lag(day) OVER w, -1, -lag(sc) OVER w, -lag(cs) OVER w FROM versions WINDOW w AS (PARTITION BY uuid ORDER BY arrival_date))
SELECT arrival_date, day, sum(n) AS requests, sum(sc) AS sc_bytes, sum(cs) AS cs_bytes FROM effects WHERE day IS NOT NULL
GROUP BY 1, 2 HAVING sum(n) != 0 OR sum(sc) != 0 OR sum(cs) != 0
"""
