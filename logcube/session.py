"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# partition coalescing and skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "logcube",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder.  On a
    cluster that would lie on one machine's disk, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_spark_checkpoint(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="logcube-")
    sc.setCheckpointDir(local)
    return local


def _parent_of_spark_checkpoint(path: str) -> str:
    # setCheckpointDir appends a random sub-folder; keep writing beside it.
    return path.rstrip("/").rsplit("/", 1)[0]


_MADE_HERE: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/logcube-work/{name}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created with :func:`work_dir`.

    Any other path is refused, so nothing the caller or the data named can
    be removed.
    """
    if path not in _MADE_HERE:
        raise ValueError(f"not a work folder made by this run: {path}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _MADE_HERE.discard(path)


@contextmanager
def passing_work(spark: SparkSession, keep: str) -> Iterator[None]:
    """Remove, after the block, all work folders made in it but ``keep``."""
    before = set(_MADE_HERE)
    yield
    for path in _MADE_HERE - before - {keep}:
        remove_work_dir(spark, path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table ``name`` below a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder with a known schema; empty when nothing was ever written there."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
