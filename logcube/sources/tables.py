"""Reading the stored tables a deployment keeps in one folder, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcube.session import table_path

PROXY_LINES = "proxy_lines"
ACCESS_LINES = "access_lines"
SITE_CONFIG = "site_config"
ENRICHED = "enriched_requests"
USER_DIRECTORY = "user_directory"
ORG_SNAPSHOTS = "org_snapshots"
DAILY_ROLLUP = "daily_rollup"
FILE_LISTING = "file_listing"
MIXED_LINES = "mixed_lines"
LAYOUT_RULES = "layout_rules"
ENRICHED_TEXT = "enriched_text"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
