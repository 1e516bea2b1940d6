"""Lookups that attach user and organisation fields to requests.

Dimensions are deduplicated to one row per key *before* the join, so a left
join never changes the number of requests.  The joins are plain equi-joins:
Spark broadcasts the dimension when its measured size is under the broadcast
threshold and otherwise shuffles both sides, with AQE splitting skewed
partitions (service accounts carry several percent of all requests).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcube.functions.text import norm_key


NULL_KEY_SPREAD = 512


def left_lookup(df: DataFrame, dim: DataFrame, key: str, spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """Left equi-join on ``key`` that keeps rows with a null key off a single partition.

    Rows whose key is null can never match, but a shuffled join would still
    send all of them to the one partition null hashes to.  Each side gets a
    salt column: 0 on every dimension row and every keyed row, and for
    null-keyed rows a value from 1 to ``spread`` taken from a hash of the row's
    ``uuid`` (of the whole row where it has none, which reads every column),
    so they spread over many partitions and still find no match.  When Spark
    broadcasts the dimension the salt costs one integer column.
    """
    hashed = ["uuid"] if "uuid" in df.columns else df.columns
    salt = F.when(F.col(key).isNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in hashed]), F.lit(spread)) + 1
                  ).otherwise(F.lit(0))
    left = df.withColumn("_salt", salt.cast("int"))
    # Not a literal: a constant salt would be folded into a join filter and
    # dropped from the partitioning keys.
    right = dim.withColumn("_salt", F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    return left.join(right, [key, "_salt"], "left").drop("_salt")


def current_directory(users: DataFrame) -> DataFrame:
    """One directory row per normalised username: the latest ``updated_at``, ties to the greatest vid.

    Columns: key, vid, vzeid, display_name, department, updated_at (those present).
    Built with ``max_by`` over a struct so the winner is picked during the
    partial aggregation, without a window over each key's rows.
    """
    keep = [c for c in ("vid", "vzeid", "display_name", "department", "updated_at")
            if c in users.columns]
    ranked = users.select(norm_key("username").alias("key"), *keep)
    order = F.struct(F.col("updated_at"), F.col("vid"))
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), order)
    return (ranked.groupBy("key").agg(best.alias("_w"))
            .select("key", *[F.col(f"_w.{c}").alias(c) for c in keep]))


def enrich_users(df: DataFrame, users: DataFrame, on: str = "cs_username") -> DataFrame:
    """Attach ``vid`` and ``vzeid`` from the directory; the row count never changes.

    The key is the username trimmed and lower-cased on both sides.  Existing
    ``vid`` / ``vzeid`` columns are replaced; a miss or a null user gives nulls.
    """
    slim = users.select("username", "vid", "vzeid", "updated_at")
    directory = current_directory(slim).select(
        F.col("key").alias("_ukey"), F.col("vid").alias("_vid"), F.col("vzeid").alias("_vzeid"))
    keyed = df.withColumn("_ukey", norm_key(on))
    joined = left_lookup(keyed, directory, "_ukey")
    out = joined.drop("_ukey")
    for name in ("vid", "vzeid"):
        if name in df.columns:
            out = out.withColumn(name, F.col(f"_{name}"))
        else:
            out = out.withColumnRenamed(f"_{name}", name)
    return out.drop("_vid", "_vzeid").select(
        *df.columns, *[c for c in ("vid", "vzeid") if c not in df.columns])


def snapshot_companies(snapshots: DataFrame, snapshot_date: str | dt.date | None = None) -> DataFrame:
    """One company per vzeid in one dated snapshot: lower-cased, trimmed, the smallest if several.

    Without a date the latest snapshot is used; its date is a scalar subquery
    Spark evaluates once and applies as a filter value.
    """
    if snapshot_date is None:
        wanted = snapshots.agg(F.max("snapshot_date")).scalar()
    else:
        day = dt.date.fromisoformat(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
        wanted = F.lit(day)
    return (snapshots.where(F.col("snapshot_date") == wanted)
            .groupBy("vzeid").agg(F.min(norm_key("company_name")).alias("company_name")))


def enrich_org(df: DataFrame, snapshots: DataFrame, snapshot_date: str | dt.date | None,
               on: str = "vzeid") -> DataFrame:
    """Attach ``company_name`` from one dated organisation snapshot.

    Without a snapshot date rows pass through with a null company.
    """
    if snapshot_date is None:
        return df.withColumn("company_name", F.lit(None).cast("string"))
    companies = snapshot_companies(snapshots, snapshot_date).withColumnRenamed("vzeid", "_okey")
    joined = left_lookup(df.withColumn("_okey", F.col(on)), companies, "_okey")
    return joined.drop("_okey")


def company_changes(snapshots: DataFrame) -> DataFrame:
    """People whose company differs between consecutive snapshot dates.

    Consecutive dates come from ``lead`` over the distinct snapshot dates
    (one row per snapshot), and each person's pair of companies from an
    equi-join on (vzeid, date), so no task holds a whole snapshot.
    """
    per_person = (snapshots.groupBy("vzeid", "snapshot_date")
                  .agg(F.min(norm_key("company_name")).alias("company")))
    dates = snapshots.select("snapshot_date").distinct()
    pairs = (dates.select(F.col("snapshot_date").alias("from_date"),
                          F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
                          .alias("to_date"))
             .where(F.col("to_date").isNotNull()))
    a = per_person.alias("a")
    b = per_person.alias("b")
    return (a.join(pairs, F.col("a.snapshot_date") == pairs["from_date"])
            .join(b, (F.col("b.vzeid") == F.col("a.vzeid"))
                  & (F.col("b.snapshot_date") == F.col("to_date")))
            .where(~F.col("a.company").eqNullSafe(F.col("b.company")))
            .select(F.col("a.vzeid").alias("vzeid"), "from_date", "to_date",
                    F.col("a.company").alias("from_company"),
                    F.col("b.company").alias("to_company")))
