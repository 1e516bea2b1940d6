"""Mixing of sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it.  The rates stay as close as relative entropy
allows to taking each document once, while each source's words meet its target and no rate passes
the limit.  Their solution is an exponential tilt by document size, with one dual value per source.
Newton iterations find these values from counts of documents by source and size; rounding then turns
rates into whole copies, such that a source misses its target by at most about one long document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcube.llm.membership import keyed_rows
from logcube.session import read_parquet, table_path, work_dir

WORD = r"[^\x20\x09-\x0D]+"
RANKED_TOGETHER = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, limit: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words.  A target stops at ``limit`` times its source's size, and the others share what is left
    by weight.  With sources ordered by when they reach that stop, running sums give the level at
    which the rest meet the total.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    stops = total.withColumn("weight", weight).withColumn("stop", limit * F.col("source_size"))
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))
    return stops.withColumn("level", level).withColumn("level", F.max(open_level).over(everything)).select(
        "source", "source_size",
        F.least("stop", F.coalesce(F.col("level") * F.col("weight"), F.col("stop"))).alias("target"))


def _rate(dual: Column, size: Column, limit: float) -> Column:
    return F.when(dual.isNull(), F.lit(limit)).otherwise(F.least(F.exp(F.least(dual * size, F.lit(50.0))), F.lit(limit)))


def balanced_duals(spark: SparkSession, classes: DataFrame, targets: DataFrame, limit: float,
                   tolerance: float = 1e-4, iterations: int = 60) -> DataFrame:
    """The targets with each source's ``dual``; null where every document is taken ``limit`` times.

    ``classes`` counts the ``documents`` of each source and size.  A Newton step on the logarithm of
    the words taken is kept within a shrinking bracket, so every source converges.  The state of an
    iteration is one row per source, written as a table so that lineage stays short.
    """
    shortest = classes.where("size > 0").groupBy(F.col("source").alias("of")).agg(F.min("size").alias("shortest"))
    ask = targets.join(shortest, F.col("source").eqNullSafe(F.col("of")), "left")
    state = ask.where((F.col("target") > 0) & (F.col("target") < limit * F.col("source_size") * (1 - 1e-9))).select(
        "source", "source_size", "target", F.lit(0.0).alias("dual"), F.lit(None).cast("double").alias("low"),
        (F.log(F.lit(float(limit))) / F.col("shortest")).alias("high"), F.lit(1.0).alias("error"))
    rate = _rate(F.col("dual"), F.col("size"), limit)
    words = F.col("documents") * F.col("size") * rate
    slope = F.when(rate < limit, words * F.col("size")).otherwise(0.0)
    for _ in range(iterations):
        path = work_dir(spark, "mixing-duals")
        sums = classes.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).groupBy(
            "s.source", "source_size", "target", "dual", "low", "high").agg(F.sum(words).alias("taken"), F.sum(slope).alias("slope"))
        over = F.col("taken") > F.col("target")
        newton = F.col("dual") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope")
        moved = sums.withColumn("low", F.when(~over, F.col("dual")).otherwise(F.col("low"))).withColumn(
            "high", F.when(over, F.col("dual")).otherwise(F.col("high")))
        inside = (newton < F.col("high")) & (F.col("low").isNull() | (newton > F.col("low")))
        halved = F.when(F.col("low").isNull(), 2 * F.col("dual") - 1 / F.col("source_size")).otherwise(
            (F.col("low") + F.col("high")) / 2)
        error = F.abs(F.col("taken") / F.col("target") - 1)
        moved.select("source", "source_size", "target", F.when(error < tolerance, F.col("dual")).when(
            (F.col("slope") > 0) & inside, newton).otherwise(halved).alias("dual"), "low", "high",
            error.alias("error")).write.parquet(path)
        state = read_parquet(spark, path, state.schema)
        if (state.agg(F.max("error")).first()[0] or 0) < tolerance:
            break
    found = state.select(F.col("source").alias("solved"), "dual")
    return targets.join(found, F.col("source").eqNullSafe(F.col("solved")), "left").drop("solved")


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, limit: float = 2.0, row_id: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: ``row_id, source, size, source_size, target, copies``.

    ``copies`` is a whole number up to ``limit``.  Null texts have size 0 and are taken once when
    their source is wanted at all.  Rows that repeat an id are documents of their own, with equal
    ids; an empty table gives no rows.  Reruns over the same rows agree.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing-sizes")
    sizes = docs.select(F.col(row_id), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sizes.write.parquet(path)
    sizes = read_parquet(spark, path, sizes.schema)
    classes = sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    duals = balanced_duals(spark, classes, source_targets(sizes, weights, share, limit), limit)
    # Documents of one source and size are alike.  A class of very many is ranked in several parts.
    parts = classes.withColumn("parts", F.ceil(F.col("documents") / RANKED_TOGETHER))
    key = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    placed = sizes.alias("d").join(parts.alias("p"), key("d", "p") & (F.col("d.size") == F.col("p.size"))).select(
        "d.*", F.pmod(F.xxhash64(F.col(row_id).cast("string")), F.col("parts")).alias("part"))
    ladder = Window.partitionBy("c.source").orderBy("size", "part")
    wanted = placed.groupBy("source", "size", "part").agg(F.count("*").alias("documents")).alias("c").join(
        duals.alias("s"), key("c", "s")).withColumn(
        "upto", F.round(F.sum(F.col("documents") * F.when(F.col("target") > 0, _rate(F.col("dual"), F.col("size"), limit))
                              .otherwise(0.0)).over(ladder), 6)).select(
        "c.source", "size", "part", "documents", "source_size", "target",
        (F.floor(F.col("upto") + 0.5) - F.coalesce(F.floor(F.lag("upto").over(ladder) + 0.5), F.lit(0))).alias("total"))
    # Rounding may leave a source off by about one long document; its shortest ones make up for that.
    gap = F.col("target") - F.sum(F.col("total") * F.col("size")).over(Window.partitionBy("source"))
    room = F.when(F.col("gap") > 0, F.col("documents") * int(limit) - F.col("total")).otherwise(F.col("total"))
    shorter = Window.partitionBy("source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    left = F.abs("gap") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(shorter), F.lit(0))
    moved = F.greatest(F.lit(0), F.least("room", F.floor(F.when(F.col("size") > 0, left / F.col("size")).otherwise(0.0) + 0.5)))
    wanted = wanted.withColumn("gap", gap).withColumn("room", room).withColumn(
        "total", F.col("total") + F.signum("gap").cast("long") * moved)
    rank = F.row_number().over(Window.partitionBy("d.source", "d.size", "d.part").orderBy(
        F.xxhash64(F.col(row_id).cast("string")), row_id))
    same = key("d", "w") & (F.col("d.size") == F.col("w.size")) & (F.col("d.part") == F.col("w.part"))
    each = F.floor(F.col("total") / F.col("documents"))
    return placed.alias("d").join(wanted.alias("w"), same).select(
        f"d.{row_id}", "d.source", "d.size", "source_size", "target",
        F.least(each + (rank <= F.col("total") - each * F.col("documents")).cast("long"), F.lit(int(limit))).alias("copies"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, their sources' targets and the words that the mix takes of each."""
    found = mix_sources(spark.read.parquet(table_path(tables, "documents")), [3, 1, 2])
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as the mix takes them: a row for every copy.

    Documents without an id, or that share one, have their own number of copies; rows that repeat id
    and text count as one.
    """
    keyed = keyed_rows(docs, "doc_id", "text", "_key")
    copies = mix_sources(keyed, [3, 1, 2], row_id="_key").where("copies > 0").select(
        F.col("_key").alias("_taken"), F.col("copies").cast("int").alias("_copies"))
    taken = keyed.join(copies, F.col("_key") == F.col("_taken"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
