"""Web archives: writing crawled pages as WARC records and assembling captures from them.

A capture is written as a request, a response (or a revisit that refers to one with the same
payload) and a metadata record that name each other through WARC-Concurrent-To.  Reading frames the
records of gzip-compressed archives, joins those of one capture and emits a nested row for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logcube.llm.texts import prepare_workers
from logcube.session import table_path, work_dir

CRLF = "\r\n"
BETWEEN = CRLF * 2 + "WARC/"
FIELDS = {"type": "warc-type", "id": "warc-record-id", "concurrent_to": "warc-concurrent-to", "refers_to": "warc-refers-to",
          "uri": "warc-target-uri", "date": "warc-date", "digest": "warc-payload-digest"}
RECORD = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, head string, payload binary, complete boolean"


def _record(fields: dict[str, Column], block: Column) -> Column:
    """One record as text; fields without a value are left out.  The writer adds the blank lines after it."""
    lines = [F.when(v.isNotNull(), F.concat(F.lit(f"{k}: "), v, F.lit(CRLF))) for k, v in fields.items()]
    return F.concat(F.lit("WARC/1.1" + CRLF), F.concat_ws("", *lines), F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, least_revisit: int = 1000) -> None:
    """Write ``page_id, url, html`` as gzip-compressed archives below a new folder.

    A null html is an empty payload.  Of equal payloads of at least ``least_revisit`` bytes only that
    with the largest page id is stored; the others revisit it.  Rows that repeat id, url and html
    give the same record ids, so readers take them as one capture.
    """
    name = lambda kind: F.regexp_replace(F.md5(F.concat_ws("|", F.lit(kind), "page_id", "url", "digest")),
                                         "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    page = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "%0A").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html")).withColumn("id", name("response"))
    stored = page.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max(F.struct("page_id", "id")).alias("stored"))
    page = page.join(stored.select(F.col("digest").alias("of"), F.col("stored.id").alias("stored")),
                     (F.col("digest") == F.col("of")) & (F.col("size") >= least_revisit), "left")
    again = F.coalesce(F.col("stored") != F.col("id"), F.lit(False))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    answer = _record(
        {"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": F.col("id"), **common,
         "WARC-Refers-To": F.when(again, F.col("stored")), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
         "Content-Type": F.lit("application/http;msgtype=response")}, F.concat(head, F.when(again, "").otherwise(F.col("html"))))
    beside = {"WARC-Concurrent-To": F.col("id"), **common}
    asked = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}"))
    request = _record({"WARC-Type": F.lit("request"), "WARC-Record-ID": name("request"), **beside,
                       "Content-Type": F.lit("application/http;msgtype=request")}, asked)
    about = _record({"WARC-Type": F.lit("metadata"), "WARC-Record-ID": name("metadata"), **beside,
                     "Content-Type": F.lit("application/warc-fields")},
                    F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)))
    page.select(F.explode(F.array(request, answer, about)).alias("value")).write.option("lineSep", CRLF * 2).option(
        "compression", "gzip").text(path)


def _parsed(record: bytes) -> tuple[dict[str, str], bytes, int]:
    """Named fields of a record, what follows them, and the length that it declares."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split(CRLF)[1:]:
        key, _, value = line.partition(":")
        fields.setdefault(key.strip().lower(), value.strip())
    length = fields.get("content-length", "")
    return fields, block, int(length) if length.isdigit() else len(block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives, one row each, payloads as bytes.

    Spark streams a file and cuts it where a record may begin.  A payload that quotes such a place is
    put together again from its declared length, whatever it quotes, up to the end of its file.  A record cut short has ``complete`` false.  HTTP
    heads are apart from payloads; a revisit's size is that of the payload it stands for.
    """

    def row(fields: dict[str, str], block: bytes, length: int) -> dict:
        head, payload = b"", block[:length]
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
        told = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split(CRLF))}
        found = {name: fields.get(key) for name, key in FIELDS.items()}
        size = told.get("content-length", "")
        if found["type"] == "revisit" and size.isdigit():
            found["payload_bytes"] = int(size)
        else:
            found |= {"payload_bytes": len(payload), "digest": "sha1:" + hashlib.sha1(payload).hexdigest()}
        return found | {"head": head.decode("utf-8", "replace"), "payload": payload, "complete": len(block) >= length}

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*FIELDS, "payload_bytes", "head", "payload", "complete"]
        kinds = [*[pa.string()] * len(FIELDS), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
        between, out = BETWEEN.encode(), []
        held: tuple[dict, bytearray, int] | None = None
        last = None
        for batch in batches:
            for piece, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                same, last = file == last, file
                if held and same and len(held[1]) < held[2]:
                    held[1].extend(between + piece)
                else:
                    if held:
                        out.append(row(held[0], bytes(held[1]), held[2]))
                    fields, block, length = _parsed(piece)
                    held = (fields, bytearray(block), length)
                # The text reader can miss a separator at the edge of its buffer.
                while held[1].startswith(between, held[2]):
                    out.append(row(held[0], bytes(held[1]), held[2]))
                    fields, block, length = _parsed(bytes(held[1][held[2] + len(between):]))
                    held = (fields, bytearray(block), length)
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in out], k) for n, k in zip(names, kinds, strict=True)], names)
            out = []
        if held:
            out = [row(held[0], bytes(held[1]), held[2])]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in out], k) for n, k in zip(names, kinds, strict=True)], names)

    prepare_workers(spark)
    pieces = spark.read.option("lineSep", BETWEEN).schema("value string").text(path)
    return pieces.select(F.col("value").cast("binary"), "_metadata.file_path").mapInArrow(frame, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its ``requests`` and ``metadata``.

    Records delivered twice count once.  A capture without request or metadata has empty lists;
    requests and metadata of unknown captures are left out.
    """
    once = records.dropDuplicates(["id"])
    beside = once.where(F.col("type").isin("request", "metadata")).groupBy(F.col("concurrent_to").alias("of")).agg(
        *[F.sort_array(F.collect_list(F.when(F.col("type") == kind, F.struct("id", "head", F.col("payload").cast("string").alias("body"))))).alias(name)
          for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    none = F.array().cast("array<struct<id:string,head:string,body:string>>")
    return once.where(F.col("type").isin("response", "revisit")).join(beside, F.col("id") == F.col("of"), "left").select(
        *once.drop("concurrent_to").columns, F.coalesce("requests", none).alias("requests"), F.coalesce("metadata", none).alias("metadata"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each capture holds."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables, "pages")), path)
    page = F.regexp_extract(F.element_at("metadata.body", 1), r"page-id: (-?\d+)", 1).try_cast("long")
    found = captures(read_records(spark, path)).select("id", "type", "refers_to", "payload_bytes", F.substring_index("digest", ":", -1).alias(
        "payload_digest"), page.alias("page_id"))
    targets = found.where("type = 'response'").select(F.col("id").alias("target"), F.col("page_id").alias("target_page"))
    # A response looks up itself, which spreads the rows that refer to nothing.
    return found.join(targets, F.coalesce("refers_to", "id") == F.col("target"), "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("target_page")).alias("refers_to"))
