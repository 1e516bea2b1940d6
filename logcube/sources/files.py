"""Listing and reading files below landing roots.

``list_files`` turns folder trees into a table of paths, base names, sizes and
modification times without reading file contents (the ``binaryFile`` source
prunes the content column).  Empty files are not listed by that source.
``read_unprocessed`` reads the lines of every file below a root except those
whose name ends with ``.processed`` (a suffix test, so ``x.processed.log`` is
still read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.functions.text import base_name
from logcube.sources.raw import file_lines, number_lines

PROCESSED_SUFFIX = ".processed"


def list_files(spark: SparkSession, roots: Sequence[str] | str) -> DataFrame:
    """Distinct files below the roots: path, file_name, size_bytes, modified_at."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(list(roots) if not isinstance(roots, str) else roots)
               .select("path", F.col("length").alias("size_bytes"),
                       F.col("modificationTime").alias("modified_at")))
    return (listing.dropDuplicates(["path"])
            .select("path", base_name("path").alias("file_name"), "size_bytes", "modified_at"))


def read_unprocessed(spark: SparkSession, root: str, consumed: DataFrame | None = None) -> DataFrame:
    """Lines of every file below ``root`` not yet consumed, numbered from 1.

    Left out are files marked by name, and those whose ``path`` is in ``consumed``, a ledger that
    names files as :func:`list_files` does.
    """
    lines = file_lines(spark.read.option("recursiveFileLookup", True), root)
    lines = lines.where(~base_name("file_path").endswith(PROCESSED_SUFFIX))
    numbered = number_lines(lines).select("file_path", "line_no", "line")
    if consumed is None:
        return numbered
    # Listings write local paths as file:/x, the text reader as file:///x.
    plain = lambda c: F.regexp_replace(c, "^file:/+", "/")
    return numbered.join(consumed.select(plain("path").alias("_path")), plain("file_path") == F.col("_path"), "left_anti")
