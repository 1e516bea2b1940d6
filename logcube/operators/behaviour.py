"""Reports on how users and their machines behave over time.

Each follows one key (an address, or a user and host) through time.  A hot key is split by day: the
windows run inside a day, and one row per day carries over what later days need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logcube.functions import timefmt
from logcube.functions.text import norm_user, strip


def attribute_anonymous(df: DataFrame) -> DataFrame:
    """Requests without a user, each with the user last seen on its site and client address.

    Of several users seen at that latest time the smallest name counts.  ``likely_user`` and
    ``seen_at`` are null where nobody was seen before, or the request has no address or time.
    """
    rows = df.select("uuid", "site", "c_ip", "datetime", norm_user().alias("user"))
    placed = F.col("c_ip").isNotNull() & F.col("datetime").isNotNull()
    named = (rows.where(placed & F.col("user").isNotNull()).groupBy("site", "c_ip", "datetime")
             .agg(F.min("user").alias("user")).withColumn("uuid", F.lit(None).cast("string")))
    anonymous = rows.where(F.col("user").isNull())
    sighting = F.when(F.col("user").isNotNull(), F.struct("datetime", "user"))
    events = (named.unionByName(anonymous.where(placed)).withColumn("seen", sighting)
              .withColumn("day", timefmt.utc_day("datetime")))

    address = ["site", "c_ip"]
    so_far = (Window.partitionBy(*address, "day").orderBy("datetime", F.col("seen").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days_before = Window.partitionBy(*address).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*address, "day").agg(F.max("seen").alias("latest"))
               .select(*address, "day", F.last("latest", True).over(days_before).alias("carried"))
               .where(F.col("carried").isNotNull()))
    found = (events.withColumn("today", F.last("seen", True).over(so_far)).where(F.col("seen").isNull())
             .join(carried, [*address, "day"], "left").withColumn("by", F.coalesce("today", "carried")))
    nobody = anonymous.where(~placed).select(
        "uuid", *address, "datetime", F.lit(None).cast("string").alias("likely_user"),
        F.lit(None).cast("timestamp").alias("seen_at"))
    return found.select("uuid", *address, "datetime", F.col("by.user").alias("likely_user"),
                        F.col("by.datetime").alias("seen_at")).unionByName(nobody)


def _square(micros: Column) -> Column:
    whole = micros.cast("decimal(19,0)")
    return whole * whole


def contact_regularity(df: DataFrame, least_contacts: int = 3) -> DataFrame:
    """Mean gap and its relative spread between a user's contacts with a host.

    Contacts are distinct times.  ``variation`` is the population standard deviation of the gaps
    over their mean; its sums are exact, so a perfect timer gives 0.
    """
    pair = ["user", "host"]
    rows = (df.select(norm_user().alias("user"), norm_user("cs_host").alias("host"),
                      F.unix_micros("datetime").alias("at"), timefmt.utc_day("datetime").alias("day"))
            .where("user is not null and host is not null and at is not null"))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*pair, "day").orderBy("at"))
    # Repeated times have a gap of 0, which adds no contact and no square.
    days = rows.withColumn("gap", gap).groupBy(*pair, "day").agg(
        F.count(F.when(F.coalesce("gap", F.lit(1)) > 0, 1)).alias("contacts"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum(_square(F.col("gap"))).alias("squares"))
    night = F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("day"))
    none = F.lit(0).cast("decimal(38,0)")
    totals = days.withColumn("night", night).groupBy(*pair).agg(
        F.sum("contacts").alias("contacts"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum(F.coalesce("squares", none) + F.coalesce(_square(F.col("night")), none)).alias("squares"))
    span, gaps = F.col("last") - F.col("first"), F.col("contacts") - 1
    spread = gaps.cast("decimal(19,0)") * F.col("squares") - _square(span)
    return totals.where(F.col("contacts") >= least_contacts).select(
        *pair, "contacts", F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"), (span / gaps / F.lit(1e6)).alias("mean_gap"),
        (F.sqrt(spread.cast("double")) / span).alias("variation"))


def upload_baseline(df: DataFrame, days: int = 28) -> DataFrame:
    """Each user's daily upload against their average over the ``days`` calendar days before."""
    daily = (df.select(norm_user().alias("user"), timefmt.utc_day("datetime").alias("day"), "cs_bytes")
             .where("user is not null and day is not null").groupBy("user", "day")
             .agg(F.sum(F.coalesce("cs_bytes", F.lit(0).cast("bigint"))).alias("cs_bytes")))
    before = Window.partitionBy("user").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    average = F.coalesce(F.sum("cs_bytes").over(before), F.lit(0).cast("bigint")) / F.lit(days)
    return daily.withColumn("baseline", average).withColumn(
        "ratio", F.when(F.col("baseline") != 0, F.col("cs_bytes") / F.col("baseline")))


def virus_exposure(df: DataFrame) -> DataFrame:
    """Users who fetched an address without an alarm that was found infected at any time.

    An address is host and path in lower case.  Per address and user: the distinct requests without
    detection, the first and last of them, and the first detection there by anyone.  Each address's
    detections are reduced to one row before they meet its requests.
    """
    rows = df.select("uuid", "datetime", F.lower("cs_host").alias("host"), F.lower("cs_uri_path").alias("path"), norm_user().alias("user"),
                     F.coalesce(strip("x_virus_id") != "", F.lit(False)).alias("detected"))
    infected = rows.where("detected and host is not null and path is not null").groupBy("host", "path").agg(F.min("datetime").alias("first_detected"))
    fetched = rows.where("not detected and user is not null").join(infected, ["host", "path"])
    # Repeated rows first become one request, so no task holds the ids of a hot address.
    once = fetched.groupBy("host", "path", "user", "first_detected", "uuid").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    return once.groupBy("host", "path", "user", "first_detected").agg(
        F.count("uuid").alias("requests"), F.min("first").alias("first_request"), F.max("last").alias("last_request")).select(
        "host", "path", "user", "requests", "first_request", "last_request", "first_detected")
