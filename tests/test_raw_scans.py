"""Raw-line scans against a plain-Python reading of the same lines."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from logcube import schemas
from logcube.functions.fields import field_values, split_fields
from logcube.plans import raw_logs
from tests.plain_parse import parse_time, resolved_layout, split_line


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _configs(tables: str) -> dict[str, dict]:
    return {r["site"].strip(): r for r in _rows(tables, "site_config")}


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_split_fields_edge_cases(spark):
    # Made-up lines covering quotes, brackets, blank fields and truncation.
    lines = [
        'a "b c" d',
        "a  b",
        "a ",
        '[01/Feb/2024:10:00:00 +0100] x "-" -',
        '"unclosed quote here',
        '"x"y z',
        "",
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [list(r[0]) for r in df.select(field_values(split_fields("line"))).collect()]
    assert got == [split_line(s) for s in lines]
    assert got[1] == ["a", None, "b"]
    assert got[3] == ["[01/Feb/2024:10:00:00 +0100]", "x", None, None]


def test_scan_versioned_logs_matches_python(spark, tables):
    cfgs = _configs(tables)
    expected = collections.Counter()
    for r in _rows(tables, "proxy_lines"):
        cfg = cfgs.get(r["site"])
        line = r["line"]
        if not cfg or not cfg["active"] or line == "" or line.startswith("#"):
            continue
        name, fields = resolved_layout(cfg)
        vals = split_line(line)
        bad = len(vals) != len(fields)
        rec = {} if bad else dict(zip(fields, vals))
        expected[(r["file_path"], r["line_no"], r["site"], name, bad, rec.get("cs_username"),
                  rec.get("cs_host"), rec.get("sc_status"), rec.get("sc_bytes"))] += 1
    got = collections.Counter(tuple(x) for x in raw_logs.scan_versioned_logs(spark, tables).collect())
    assert got == expected


def test_raw_line_validation_matches_python(spark, tables):
    cfgs = _configs(tables)
    counts = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in _rows(tables, "proxy_lines"):
        cfg = cfgs.get(r["site"])
        if not cfg or not cfg["active"]:
            continue
        c = counts[(r["site"], r["arrival_date"])]
        line = r["line"]
        if line == "":
            c[1] += 1
        elif line.startswith("#"):
            c[0] += 1
        elif len(split_line(line)) == len(resolved_layout(cfg)[1]):
            c[2] += 1
        else:
            c[3] += 1
        c[4] += 1
    expected = collections.Counter((k[0], k[1], *v) for k, v in counts.items())
    got = collections.Counter(tuple(x) for x in raw_logs.raw_line_validation(spark, tables).collect())
    assert got == expected


def test_derive_event_time_matches_python(spark, tables):
    cfgs = _configs(tables)
    expected = collections.Counter()
    for r in _rows(tables, "proxy_lines"):
        cfg = cfgs.get(r["site"])
        line = r["line"]
        if not cfg or not cfg["active"] or line == "" or line.startswith("#"):
            continue
        _, fields = resolved_layout(cfg)
        vals = split_line(line)
        if len(vals) != len(fields):
            continue
        t = parse_time(dict(zip(fields, vals)))
        expected[(r["file_path"], r["line_no"], r["site"], t, t.date() if t else None)] += 1
    got = collections.Counter(tuple(x) for x in raw_logs.derive_event_time(spark, tables).collect())
    assert got == expected


def test_scan_logs_one_layout(spark, tables):
    from logcube import schemas
    fields = schemas.BASIC_B
    expected = collections.Counter()
    for r in _rows(tables, "proxy_lines"):
        line = r["line"]
        if r["site"] != "tor1" or line == "" or line.startswith("#"):
            continue
        vals = split_line(line)
        bad = len(vals) != len(fields)
        expected[(r["file_path"], r["line_no"], *([None] * len(fields) if bad else vals), bad)] += 1
    df = raw_logs.scan_logs(spark, tables)
    assert df.columns == ["file_path", "line_no", *fields, "malformed"]
    assert collections.Counter(tuple(x) for x in df.collect()) == expected


def test_scan_padded_logs_skips_pad(spark, tables):
    from logcube import schemas
    fields = schemas.padded(schemas.BASIC_B_V2)
    names = ["sc_status", "s_action", "cs_method", "cs_host", "sc_bytes", "cs_bytes", "cs_threat_risk"]
    expected = collections.Counter()
    for r in _rows(tables, "proxy_lines"):
        line = r["line"]
        if r["site"] != "sao1" or line == "" or line.startswith("#"):
            continue
        vals = split_line(line)
        bad = len(vals) != len(fields)
        rec = {} if bad else dict(zip(fields, vals))
        expected[(r["file_path"], r["line_no"], bad, *[rec.get(n) for n in names])] += 1
    got = collections.Counter(tuple(x) for x in raw_logs.scan_padded_logs(spark, tables).collect())
    assert got == expected
    assert sum(1 for k in got if not k[2]) > 0


def test_normalize_case_is_idempotent(spark, sf001):
    from logcube.operators.normalize import normalize_case
    once = raw_logs.normalize_case(spark, sf001)
    twice = normalize_case(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    sample = once.where("cs_host is not null").first()
    assert sample.cs_host == sample.cs_host.lower()
    assert sample.sc_status == sample.sc_status.upper()


def test_split_url_parts(spark):
    from logcube.functions.url import split_url
    # Made-up URLs: port, user part, no extension, query and fragment, not a URL.
    urls = ["https://u@Host.example:8443/a/b.tar.gz?x=1#f", "http://h.example/dir/", "ftp://h",
            "not a url", "https://h.example/p.php?q"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    parts = split_url("u")
    rows = df.select(*[parts[k].alias(k) for k in
                       ("scheme", "host", "port", "path", "query", "extension")]).collect()
    assert tuple(rows[0]) == ("https", "Host.example", "8443", "/a/b.tar.gz", "x=1", "gz")
    assert tuple(rows[1]) == ("http", "h.example", None, "/dir/", None, None)
    assert tuple(rows[2]) == ("ftp", "h", None, "", None, None)
    assert tuple(rows[3]) == (None,) * 6
    assert tuple(rows[4]) == ("https", "h.example", None, "/p.php", "q", "php")


def test_map_fields_renames_and_types(spark, sf001):
    df = raw_logs.map_fields(spark, sf001)
    types = dict(df.dtypes)
    assert types["bytes_in"] == "bigint" and types["datetime"] == "timestamp"
    assert df.where("datetime is null").count() == 0


def test_access_logs_flag_bad_lines(spark, sf001):
    df = raw_logs.scan_access_logs(spark, sf001)
    bad = df.where("bad")
    assert bad.where("client is not null or ts is not null").count() == 0
    good = df.where("not bad")
    assert good.where("ts is null or status is null").count() == 0


def test_occurrence_numbers_across_buckets(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from logcube.operators.normalize import occurrence_numbers
    # Made-up file with many copies of one line, numbered with tiny buckets.
    rows = [("f", i, "same" if i % 3 else "other") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    small = occurrence_numbers(df, rows_per_bucket=4).orderBy("line_no").collect()
    plain = df.withColumn("occurrence", F.row_number().over(
        Window.partitionBy("file_path", "line").orderBy("line_no"))).orderBy("line_no").collect()
    assert [r.occurrence for r in small] == [r.occurrence for r in plain]


def test_route_by_file_name_overrides_layout(spark):
    from logcube.sources.raw import classify_lines, extract_fields, resolve_site_layouts, route_by_file_name
    # Made-up site whose "*_v3.log" files use the newer layout.
    config = spark.createDataFrame(
        [("s1", "proxy", "BASIC_B", False, False, True, 0)],
        "site string, source string, layout string, new_schema boolean, magic_space boolean, "
        "active boolean, utc_offset_minutes int")
    base = " ".join(["2024-01-01", "00:00:00"] + ["x"] * 23)
    v3 = " ".join(["[01/Jan/2024:00:00:00 +0000]"] + ["y"] * 36)
    lines = spark.createDataFrame(
        [("a/s1/rawdata/2024/01/01/old.log", 1, base, "s1"),
         ("a/s1/rawdata/2024/01/01/new_v3.log", 1, v3, "s1")],
        "file_path string, line_no int, line string, site string")
    classified = classify_lines(lines, resolve_site_layouts(config))
    routed = route_by_file_name(classified, [("s1", r"_v3\.log$", "BASIC_B_V3", False)])
    rows = {r.file_path.rsplit("/", 1)[1]: r for r in
            routed.select("file_path", "layout", "malformed",
                          *extract_fields(routed, ["localtime", "date"])).collect()}
    assert (rows["old.log"].layout, rows["old.log"].malformed, rows["old.log"].date) == \
        ("BASIC_B", False, "2024-01-01")
    assert (rows["new_v3.log"].layout, rows["new_v3.log"].malformed) == ("BASIC_B_V3", False)
    assert rows["new_v3.log"].localtime == "[01/Jan/2024:00:00:00 +0000]"


def test_mixed_layouts_match_python(spark, tables, scratch):
    rules = {r["site"]: r for r in _rows(tables, "layout_rules")}

    def hit(name: str, patterns: list | None) -> bool:
        return any(p.strip() in name for p in patterns or [] if p and p.strip())

    expected = collections.Counter()
    for r in _rows(tables, "mixed_lines"):
        rule = rules.get(r["site"])
        if not rule or r["line"] == "" or r["line"].startswith("#"):
            continue
        name = r["file_path"].rsplit("/", 1)[-1]
        newest = hit(name, rule["new_schema"])
        layout, padded = resolved_layout({"new_schema": newest, "layout": rule["layout"], "magic_space": hit(name, rule["magic_space"])})[0], \
            not newest and hit(name, rule["magic_space"])
        fields = schemas.padded(schemas.LAYOUTS[layout]) if padded else schemas.LAYOUTS[layout]
        values = split_line(r["line"])
        bad = len(values) != len(fields)
        rec = {} if bad else dict(zip(fields, values))
        expected[(r["file_path"], r["line_no"], r["site"], layout, padded, bad, parse_time(rec),
                  *[rec.get(c) for c in ("cs_username", "cs_host", "sc_status", "sc_bytes", "r_ip")])] += 1
    got = raw_logs.ingest_mixed_layouts(spark, tables, f"{scratch}/bad")
    assert collections.Counter(map(tuple, got.collect())) == expected
    assert {k[4] for k in expected} == {True, False} and any(k[6] for k in expected)
    assert spark.read.parquet(f"{scratch}/bad").count() == sum(n for k, n in expected.items() if k[5])
