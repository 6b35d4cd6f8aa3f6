"""Throttling keys that never pause: judged in hourly slots, with the result of one walk."""

import random

import pytest
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.operators import events


def walk(times, period):
    """Kept event number and how many events it hides, one after the other."""
    kept = []
    for number, second in enumerate(times):
        if not kept or second - times[kept[-1][0]] > period:
            kept.append([number, 0])
        else:
            kept[-1][1] += 1
    return sorted(map(tuple, kept))


@pytest.mark.parametrize("period", [0, 7, 60, 4000])
def test_busy_key_matches_one_walk(spark, period):
    session.prepare(spark)
    draw = random.Random(period)
    times, now = [], 1_700_000_123
    for _ in range(30_000):
        now += draw.choice([0, 1, 1, 2, 5, 9]) if draw.random() < 0.9995 else draw.randrange(period + 200)
        times.append(now)
    rows = spark.createDataFrame(list(enumerate(times)), "log_id long, second long").select(
        "log_id", F.lit("busy").alias("source_key"), F.timestamp_seconds("second").alias("logged_at"))
    found = events.throttle_by_key(rows, period=period).select("log_id", "suppressed").collect()
    assert sorted(map(tuple, found)) == walk(times, period)


def test_event_every_second_is_spread_over_hours(spark):
    session.prepare(spark)
    rows = spark.range(86_400).select(
        F.col("id").alias("log_id"), F.lit("busy").alias("source_key"), F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("logged_at"))
    sec = F.unix_seconds("logged_at")
    slots = events.throttle_slots(
        rows.select(F.lit("g").alias("_group"), F.struct(F.timestamp_seconds(F.lit(1_700_000_000)).alias("logged_at")).alias("segment"), sec.alias("sec")),
        60)
    assert sorted(r["count"] for r in slots.groupBy("_slot").count().collect()) == [3600] * 24
    kept = events.throttle_by_key(rows, period=60)
    assert sorted(r.log_id for r in kept.collect()) == list(range(0, 86_400, 61))
