"""Removal of runs of lines that repeat earlier ones, found by winnowing.

Lines are hashed.  A span is the fewest lines from one line on, or back from it, that hold
``run_words`` words; the spans inside a repeated run cover all of it.  The smallest line hash of a
span is its fingerprint, which equal spans share, so only spans whose fingerprint stands in two
places are compared.  They are compared as a whole: every span but the first of its equals is
deleted, whatever surrounds it and however common its single lines are.  Spans begin and end with
words; a match is then extended both ways over the blank lines that an earlier place has as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcube.llm.membership import split_by_membership
from logcube.session import read_parquet, table_path, work_dir

WORD = r"[^\x20\x09-\x0D]+"


def repeated_lines(docs: DataFrame, run_words: int, row_id: str, text: str) -> DataFrame:
    """``doc, body, cuts``: the first and last numbers of lines to delete, from 0, by id and hash of the text."""
    spark = docs.sparkSession
    path = work_dir(spark, "line-spans")
    numbered = F.transform(F.split(text, "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(F.trim(x)).alias("hash"), F.regexp_count(x, F.lit(WORD)).cast("long").alias("words")))
    # Rows that repeat both id and text are one document here.
    lines = docs.where(F.col(text).isNotNull() & F.col(row_id).isNotNull()).select(
        F.col(row_id).alias("doc"), F.xxhash64(text).alias("body"), F.size(numbered).alias("size"),
        F.filter(numbered, lambda x: x["words"] > 0).alias("lines")).groupBy("doc", "body").agg(
        F.first("lines").alias("lines"), F.first("size").alias("size")).select("doc", "body", "size", F.inline("lines"))

    # Blank lines are only counted, so a frame never holds more lines than words.
    inside = Window.partitionBy("doc", "body")
    placed = lines.withColumn("end", F.sum("words").over(inside.orderBy("line"))).withColumn("start", F.col("end") - F.col("words")).withColumn(
        "above", F.col("line") - 1 - F.lag("line", 1, -1).over(inside.orderBy("line"))).withColumn(
        "below", F.coalesce(F.lead("line").over(inside.orderBy("line")), F.col("size")) - 1 - F.col("line"))
    onward = inside.orderBy("start").rangeBetween(Window.currentRow, run_words - 1)
    back = inside.orderBy("end").rangeBetween(1 - run_words, Window.currentRow)
    for name, frame in (("onward", onward), ("back", back)):
        held = F.collect_list(F.struct("line", "hash", "above", "below")).over(frame)
        placed = placed.withColumn(name, F.struct(
            held.alias("lines"), F.sum("words").over(frame).alias("held"), F.min(F.struct("hash", "line")).over(frame).alias("print")))
    # A span back that is full only with its last line is also the span onward from its first.
    whole = F.array(F.when(F.col("onward.held") >= run_words, F.col("onward")),
                    F.when(F.col("back.held") - F.col("words") >= run_words, F.col("back")))
    first, last = F.element_at("of.lines", 1), F.element_at("of.lines", -1)
    content = [first["hash"], F.transform(F.slice("of.lines", F.lit(2), F.size("of.lines")), lambda x: F.struct(x["above"], x["hash"]))]
    placed.select("doc", "body", F.explode(whole).alias("of")).where("of is not null").select(
        "doc", "body", first["line"].alias("line"), last["line"].alias("last"), first["above"].alias("above"), last["below"].alias("below"),
        F.struct(F.xxhash64(*content).alias("one"), F.xxhash64(F.lit(1), *content).alias("two")).alias("key"),
        F.col("of.print.hash").alias("print"), F.col("of.print.line").alias("print_line")).write.parquet(path)
    spans = spark.read.parquet(path)

    at = F.struct("doc", "body", "print_line")
    shared = spans.groupBy("print").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last").select("print")
    likely, _ = split_by_membership(spans, F.col("print"), shared)
    place = F.struct("doc", "body", "line")
    # The first place of each number of blank lines around a span: few, however often the span occurs.
    around = likely.groupBy("key", "above", "below").agg(F.min(place).alias("first"), F.count("*").alias("n")).groupBy("key").agg(
        F.collect_list(F.struct("first", "above", "below")).alias("places"), F.sum("n").alias("n")).where("n > 1").drop("n")
    earlier = F.filter("places", lambda x: x["first"] < place)
    shared_blanks = lambda side: F.array_max(F.transform("earlier", lambda x: F.least(x[side], F.col(side))))
    later = likely.join(around, "key").withColumn("earlier", earlier).where(F.size("earlier") > 0).select(
        "doc", "body", (F.col("line") - shared_blanks("above")).alias("line"), (F.col("last") + shared_blanks("below")).alias("last"))
    # Spans overlap; each adds the lines that those before it leave.
    before = inside.orderBy("line", "last").rowsBetween(Window.unboundedPreceding, -1)
    return later.withColumn("from", F.greatest("line", F.max("last").over(before) + 1)).where("from <= last").groupBy(
        "doc", "body").agg(F.array_sort(F.collect_list(F.struct("from", "last"))).alias("cuts"))


def remove_repeated_lines(docs: DataFrame, run_words: int = 50, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated runs deleted from ``text``, and ``removed_lines``, the numbers of deleted lines.

    Lines count as equal when they differ only in outer spaces, and all lines without a word do.  The
    first position, by id and line, stays whole.  Null and empty texts, and rows without an id, stay as
    they are.
    """
    repeated = repeated_lines(docs, run_words, row_id, text).select(
        F.col("doc").alias("_doc"), F.col("body").alias("_body"), F.col("cuts").alias("_cuts"))
    path = work_dir(docs.sparkSession, "repeated-lines")
    repeated.write.parquet(path)
    repeated = read_parquet(docs.sparkSession, path, repeated.schema)
    # Only texts that may have repeats are shuffled.
    maybe, clean = split_by_membership(docs, F.xxhash64(text), repeated.select("_body"))
    none = F.array().cast("array<int>")
    found = maybe.join(repeated, (F.col(row_id) == F.col("_doc")) & (F.xxhash64(text) == F.col("_body")), "left")
    # What stays are the slices between the cuts.
    lines = F.split(text, "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("_cuts", lambda c: c["last"] + 1))
    ends = F.concat(F.transform("_cuts", lambda c: c["from"]), F.array(F.size(lines)))
    kept = F.array_join(F.flatten(F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: F.slice(
        lines, s["start"] + 1, s["end"] - s["start"]))), "\n")
    gone = F.flatten(F.transform("_cuts", lambda c: F.sequence(c["from"], c["last"])))
    kept_columns = [c for c in docs.columns if c != "removed_lines"]
    columns = [F.when(F.col("_cuts").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c) for c in kept_columns]
    return found.select(*columns, F.coalesce(gone, none).alias("removed_lines")).union(
        clean.select(*kept_columns, none.alias("removed_lines")))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without its repeated runs, and which lines went."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without repeated runs; those of which no text is left go."""
    found = remove_repeated_lines(docs)
    gone = (F.size("removed_lines") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    left = found.where(~F.coalesce(gone, F.lit(False)))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.size("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)
