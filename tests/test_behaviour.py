"""Behaviour reports on small made-up requests."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from logcube.operators import behaviour

START = dt.datetime(2024, 3, 1, 23, 50)


def _requests(spark, rows):
    """Made-up requests: user, address, minutes after the start."""
    return spark.createDataFrame(
        [(str(i), "s", ip, user, "Host", None if at is None else START + dt.timedelta(minutes=at), 7)
         for i, (user, ip, at) in enumerate(rows)],
        "uuid string, site string, c_ip string, cs_username string, cs_host string, datetime timestamp, cs_bytes long")


def test_gaps_across_midnight_and_repeats(spark):
    timer, uneven = range(0, 50, 5), [0, 1, 9, 9, 40, 3000]
    rows = _requests(spark, [("Bot ", "a", t) for t in timer] + [("ann", "a", t) for t in uneven])
    got = {r.user: r for r in behaviour.contact_regularity(rows).collect()}
    assert (got["bot"].contacts, got["bot"].mean_gap, got["bot"].variation) == (10, 300.0, 0.0)
    gaps = [60, 480, 1860, 2960 * 60]
    assert got["ann"].contacts == 5
    assert abs(got["ann"].variation - statistics.pstdev(gaps) / statistics.mean(gaps)) < 1e-12


def test_anonymous_requests_take_the_last_user_seen(spark):
    rows = _requests(spark, [("bob", "a", 0), ("Al", "a", 0), (None, "a", 0), (" ", "a", 5000), ("cy", "a", 5001),
                             (None, "a", -1), (None, None, 3), (None, "a", None), (None, "b", 9)])
    got = {r.uuid: r.likely_user for r in behaviour.attribute_anonymous(rows).collect()}
    assert got == {"2": "al", "3": "al", "5": None, "6": None, "7": None, "8": None}


def test_upload_baseline_leaves_the_day_itself_out(spark):
    rows = _requests(spark, [("u", "a", 0), ("u", "a", 1440 * 28), ("u", "a", 1440 * 57)])
    got = behaviour.upload_baseline(rows).orderBy("day").select("baseline", "ratio").collect()
    assert [tuple(r) for r in got] == [(0.0, None), (0.25, 28.0), (0.0, None)]
