"""Streams: a stop and restart from the checkpoint gives the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from logcube import schemas
from logcube.operators import late, rollup
from logcube.operators.reports import ip_lookup
from logcube.plans import raw_logs
from logcube.sinks import rollup_store
from logcube.sources.tables import ENRICHED, PROXY_LINES, SITE_CONFIG, read_table
from logcube.streaming import jobs
from tests.helpers import bag


def _split_into_files(df, folder: str, key: str, boundaries: list[dt.date],
                      arrive: str = "in") -> None:
    """Write a table as several Parquet files, delivered into ``folder/<arrive>``."""
    edges = [None, *boundaries, None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(key) < F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        files = [f for f in _ls(df.sparkSession, f"{folder}/tmp{i}") if f.endswith(".parquet")]
        _rename(df.sparkSession, files[0], f"{folder}/{arrive}/part{i:02d}.parquet")


def _ls(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(s.getPath()) for s in fs.listStatus(p)]


def _rename(spark, src, dst):
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(src).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(dst).getParent())
    fs.rename(jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst))


def _stream(spark, folder, per_trigger=1):
    return jobs.table_stream(spark, f"{folder}/in", max_files_per_trigger=per_trigger)


def test_stream_rollup_restart_equals_batch(spark, sf001, scratch):
    enriched = read_table(spark, sf001, ENRICHED)
    _split_into_files(enriched, scratch, "arrival_date", [dt.date(2024, 2, 20), dt.date(2024, 3, 10)],
                      arrive="later")
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    # the first file arrives and is processed; the job stops; two more arrive; it restarts
    _rename(spark, f"{scratch}/later/part00.parquet", f"{scratch}/in/part00.parquet")
    jobs.stream_rollup(spark, _stream(spark, scratch), store, ckpt)
    for name in ("part01.parquet", "part02.parquet"):
        _rename(spark, f"{scratch}/later/{name}", f"{scratch}/in/{name}")
    jobs.stream_rollup(spark, _stream(spark, scratch), store, ckpt)
    jobs.stream_rollup(spark, _stream(spark, scratch), store, ckpt)
    day = rollup.timefmt.utc_day("datetime")
    kept = enriched.where(F.col("datetime").isNotNull()
                          & ~late.is_late(day, F.col("arrival_date"), 5))
    expected = rollup.rollup_daily(kept)
    got = rollup_store.read_store(spark, store)
    assert bag(map(tuple, got.select(*schemas.ROLLUP_COLUMNS).collect())) == \
        bag(map(tuple, expected.select(*schemas.ROLLUP_COLUMNS).collect()))


def test_stream_ip_lookup_restart_equals_batch(spark, sf001, scratch):
    enriched = read_table(spark, sf001, ENRICHED)
    _split_into_files(enriched, scratch, "arrival_date", [dt.date(2024, 3, 1)])
    out, ckpt = f"{scratch}/ip", f"{scratch}/ckpt"
    jobs.stream_ip_lookup(spark, _stream(spark, scratch, 1), out, ckpt)
    jobs.stream_ip_lookup(spark, _stream(spark, scratch, 1), out, ckpt)
    got = jobs.read_ip_lookup(spark, out)
    cols = ["site", "day", "c_ip", "user", "first_seen", "last_seen", "hits"]
    assert bag(map(tuple, got.select(*cols).collect())) == \
        bag(map(tuple, ip_lookup(enriched).select(*cols).collect()))


def test_stream_route_late_restart_equals_batch(spark, sf001, scratch):
    enriched = read_table(spark, sf001, ENRICHED)
    _split_into_files(enriched, scratch, "arrival_date", [dt.date(2024, 3, 1)])
    out, ckpt = f"{scratch}/delta", f"{scratch}/ckpt"
    jobs.stream_route_late(_stream(spark, scratch, 1), out, ckpt)
    jobs.stream_route_late(_stream(spark, scratch, 1), out, ckpt)
    got = spark.read.parquet(out).select("uuid", "arrival_date", "event_date")
    expected = late.route_late(enriched).where(F.col("label") == "late").select(
        "uuid", "arrival_date", "event_date")
    assert bag(map(tuple, got.collect())) == bag(map(tuple, expected.collect()))


def test_stream_ingest_counts_each_file_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, PROXY_LINES)
    _split_into_files(lines, scratch, "arrival_date", [dt.date(2024, 3, 1)])
    out, quarantine, ckpt = f"{scratch}/counts", f"{scratch}/quarantine", f"{scratch}/ckpt"
    config = read_table(spark, sf001, SITE_CONFIG)
    jobs.stream_ingest_raw(spark, _stream(spark, scratch, 1), config, out, quarantine, ckpt)
    jobs.stream_ingest_raw(spark, _stream(spark, scratch, 1), config, out, quarantine, ckpt)
    got = jobs.read_ingest_counts(spark, out)
    validation = raw_logs.raw_line_validation(spark, sf001, quarantine=f"{scratch}/q2")
    totals = got.agg(F.sum("data_lines"), F.sum("malformed"), F.sum("comment_lines")).first()
    v = validation.agg(F.sum(F.col("good") + F.col("malformed")), F.sum("malformed"),
                       F.sum("comments")).first()
    assert tuple(totals) == tuple(v)
    assert got.count() == lines.join(config.where("active").select("site"), "site", "left_semi") \
        .select("file_path").distinct().count()
    assert spark.read.parquet(quarantine).count() == v[1]


def test_raw_files_stream_once_each_across_restarts(spark, scratch):
    import gzip
    import os

    def put(rel: str, text: str, gz: bool = False) -> None:
        path = f"{scratch}/land/{rel}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with (gzip.open(path, "wt") if gz else open(path, "w")) as fh:
            fh.write(text)

    # Made-up landed files in the base layout: a comment, good lines and one short line.
    good = ('2024-03-05 10:00:00 5 10.0.0.1 u1 g - OBSERVED cat - 200 TCP_HIT GET text/html http '
            'h.example 80 /p - - "agent x" 1.2.3.4 10 20 -')
    put("tor1/rawdata/2024/03/05/a.log", f"#Fields: x\n{good}\n{good}\nshort line\n")
    config = spark.createDataFrame(
        [("tor1", "proxy", "BASIC_B", False, False, True, -300)],
        "site string, source string, layout string, new_schema boolean, magic_space boolean, "
        "active boolean, utc_offset_minutes int")
    out, q, ckpt = f"{scratch}/counts", f"{scratch}/quarantine", f"{scratch}/ckpt"
    jobs.stream_ingest_raw(spark, jobs.raw_file_stream(spark, f"{scratch}/land"), config, out, q, ckpt)
    put("tor1/rawdata/2024/03/06/b.log.gz", f"{good}\n", gz=True)
    jobs.stream_ingest_raw(spark, jobs.raw_file_stream(spark, f"{scratch}/land"), config, out, q, ckpt)
    jobs.stream_ingest_raw(spark, jobs.raw_file_stream(spark, f"{scratch}/land"), config, out, q, ckpt)
    got = sorted((os.path.basename(r.file_path), str(r.arrival_date), r.data_lines, r.malformed,
                  r.comment_lines) for r in jobs.read_ingest_counts(spark, out).collect())
    assert got == [("a.log", "2024-03-05", 3, 1, 1), ("b.log.gz", "2024-03-06", 1, 0, 0)]
    bad = spark.read.parquet(q).collect()
    assert [(r.line_no, r.line) for r in bad] == [(4, "short line")]


def _site_config(spark, layout: str):
    return spark.createDataFrame(
        [("tor1", "proxy", layout, False, False, True, -300)],
        "site string, source string, layout string, new_schema boolean, magic_space boolean, "
        "active boolean, utc_offset_minutes int")


# Made-up lines: a row of numbers has 22 fields, which fit no layout.
_NUMBERED = "concat_ws(' ', " + ", ".join(f"id * {k}" for k in range(1, 23)) + ")"

_INGEST_ALONE = """
import sys
from logcube.plans import streams
from logcube.session import build_session
tables, events = sys.argv[1:]
spark = build_session("local[2]", "ingest", {"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{events}",
    "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false", "spark.checkpoint.dir": f"{tables}/shared"})
assert [r.data_lines for r in streams.stream_ingest_raw(spark, tables).collect()] == [20000]
spark.stop()
"""


def test_no_task_of_the_ingest_reads_more_than_the_stored_lines(spark, scratch):
    lines = spark.range(20000).selectExpr("'/land/tor1/a.log' file_path", "int(id + 1) line_no", f"{_NUMBERED} line", "'tor1' site",
                                          "date'2024-03-05' arrival_date")
    lines.coalesce(1).write.parquet(f"{scratch}/proxy_lines.parquet")
    _site_config(spark, "BASIC_B").write.parquet(f"{scratch}/site_config.parquet")
    os.makedirs(f"{scratch}/events")
    subprocess.run([sys.executable, "-c", _INGEST_ALONE, scratch, f"{scratch}/events"], check=True, timeout=300,
                   env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    [log] = os.listdir(f"{scratch}/events")
    with open(f"{scratch}/events/{log}") as file:
        tasks = [e["Task Metrics"] for e in map(json.loads, file) if e["Event"] == "SparkListenerTaskEnd"]
    stored = sum(os.path.getsize(f"{scratch}/proxy_lines.parquet/{f}") for f in os.listdir(f"{scratch}/proxy_lines.parquet"))
    assert max(m["Input Metrics"]["Records Read"] for m in tasks) > 0
    assert max(m["Input Metrics"]["Bytes Read"] for m in tasks) <= 1.1 * stored


def test_retried_ingest_replaces_malformed_lines_of_the_first_attempt(spark, scratch):
    lines = spark.range(3).selectExpr("'/land/tor1/a.log' file_path", "int(id + 1) line_no", f"{_NUMBERED} || ' a b c' line", "'tor1' site",
                                      "date'2024-03-05' arrival_date")
    lines.coalesce(1).write.parquet(f"{scratch}/in")
    out, q = f"{scratch}/counts", f"{scratch}/quarantine"

    def ingest(layout: str, ckpt: str) -> list[tuple]:
        jobs.stream_ingest_raw(spark, _stream(spark, scratch), _site_config(spark, layout), out, q, f"{scratch}/{ckpt}")
        return [(r.data_lines, r.malformed) for r in jobs.read_ingest_counts(spark, out).collect()]

    assert ingest("BASIC_V", "first") == [(3, 3)]
    # As if the job had stopped before its batch was committed; the layout is corrected before the restart.
    shutil.copytree(f"{scratch}/first", f"{scratch}/again", ignore=shutil.ignore_patterns("commits"))
    assert ingest("BASIC_B", "again") == [(3, 0)]
    assert spark.read.schema("line string").parquet(q).count() == 0


def test_two_streams_into_one_store_do_not_share_batch_ids(spark, sf001, scratch):
    enriched = read_table(spark, sf001, ENRICHED)
    _split_into_files(enriched, scratch, "arrival_date", [dt.date(2024, 3, 1)])
    store = f"{scratch}/store"
    jobs.stream_rollup(spark, _stream(spark, scratch), store, f"{scratch}/ckpt-a")
    jobs.stream_rollup(spark, _stream(spark, scratch), store, f"{scratch}/ckpt-b")
    day = rollup.timefmt.utc_day("datetime")
    kept = enriched.where(F.col("datetime").isNotNull()
                          & ~late.is_late(day, F.col("arrival_date"), 5))
    total = rollup_store.read_store(spark, store).agg(F.sum("count")).first()[0]
    assert total == 2 * kept.count()
