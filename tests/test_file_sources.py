"""Reading real folders: listings, unprocessed files, gzip, nested folders."""

from __future__ import annotations

import gzip
import os

from logcube.sources.files import list_files, read_unprocessed
from logcube.sources.raw import read_raw_files


def _write(path: str, text: str, gz: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as fh:
        fh.write(data)


def test_unprocessed_lines_skip_marked_files(spark, scratch):
    # Made-up landed files: plain, gzip, nested, marked and a name that only contains the marker.
    root = f"{scratch}/site/rawdata/2024/03/05"
    _write(f"{root}/a.log", "#Fields: x\nl1\nl1\n")
    _write(f"{root}/b.log.gz", "g1\ng2\n", gz=True)
    _write(f"{root}/deep/c.log", "c1\n")
    _write(f"{root}/d.log.processed", "done\n")
    _write(f"{root}/e.processed.log", "kept\n")
    rows = read_unprocessed(spark, f"{scratch}/site").collect()
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in rows)
    assert got == sorted([("a.log", 1, "#Fields: x"), ("a.log", 2, "l1"), ("a.log", 3, "l1"),
                          ("b.log.gz", 1, "g1"), ("b.log.gz", 2, "g2"), ("c.log", 1, "c1"),
                          ("e.processed.log", 1, "kept")])


def test_list_files_names_and_sizes(spark, scratch):
    _write(f"{scratch}/spool/x/one.log", "12345")
    _write(f"{scratch}/spool/two.log", "1")
    _write(f"{scratch}/raw/one.log", "123")
    rows = list_files(spark, [f"{scratch}/spool", f"{scratch}/raw"]).collect()
    got = sorted((r.file_name, r.size_bytes) for r in rows)
    assert got == [("one.log", 3), ("one.log", 5), ("two.log", 1)]


def test_read_raw_files_numbers_lines(spark, scratch):
    _write(f"{scratch}/f.log", "a\n\nb")
    rows = read_raw_files(spark, f"{scratch}/f.log").collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(1, "a"), (2, ""), (3, "b")]


def test_lines_of_a_file_split_over_tasks_keep_their_numbers(spark, scratch):
    # Made-up lines of uneven length, ending in blank ones.
    lines = [f"line {i} " + "x" * (i % 97) for i in range(5000)] + ["", ""]
    _write(f"{scratch}/big.log", "".join(f"{line}\r\n" for line in lines))
    _write(f"{scratch}/small.log", "a\n\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_raw_files(spark, [f"{scratch}/big.log", f"{scratch}/small.log"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    of = lambda name: sorted((r.line_no, r.line) for r in rows if r.file_path.endswith(name))
    assert of("big.log") == list(enumerate(lines, 1))
    assert of("small.log") == [(1, "a"), (2, "")]


def test_files_in_the_ledger_are_skipped(spark, scratch):
    _write(f"{scratch}/land/a.log", "1\n2\n")
    ledger = list_files(spark, f"{scratch}/land")
    ledger.write.parquet(f"{scratch}/ledger")
    _write(f"{scratch}/land/b.log", "3\n")
    rows = read_unprocessed(spark, f"{scratch}/land", spark.read.parquet(f"{scratch}/ledger")).collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "3")]
