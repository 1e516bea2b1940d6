"""Preparation of a training corpus: raw documents in, packed token sequences out.

Each stage is a function of the session, the documents so far and the folder of the other tables.
Its result is written as a table before the next stage reads it, so a lost executor costs no more
than the running stage.  What a stage stored for itself goes when it is done, and its input when it was
an earlier stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logcube.llm.jaccard_join import keep_one_of_each
from logcube.llm.language import keep_identified
from logcube.llm.line_dedup import drop_repeats
from logcube.llm.mixing import take_mix
from logcube.llm.packing import pack_mix
from logcube.session import passing_work, remove_work_dir, table_path, work_dir

STAGES = [
    ("identify languages", keep_identified),
    ("remove repeated lines", drop_repeats),
    ("keep one of near duplicates", keep_one_of_each),
    ("mix sources", take_mix),
    ("pack sequences", pack_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces of the last one."""
    docs, last = spark.read.parquet(table_path(tables, "documents")), None
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        with passing_work(spark, keep=path):
            stage(spark, docs, tables).write.parquet(path)
        if last:
            remove_work_dir(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
