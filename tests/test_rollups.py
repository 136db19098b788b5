"""Periods put together from daily rows, against the records themselves. All records are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from orderlake.plans import rollups
from orderlake.session import new_run_dir


def test_weekly_percentiles_from_daily_sketches(spark):
    rng = random.Random(2)
    rows = [(dt.datetime(2026, 3, 2) + dt.timedelta(hours=rng.randint(0, 24 * 14 - 1)), rng.lognormvariate(3, 1)) for _ in range(40_000)]
    records = spark.createDataFrame(rows, "occurred_at timestamp, ms double").select(
        "occurred_at", F.lit("API").alias("event_type"), F.lit(None).cast("double").alias("duration_ms"),
        F.array(F.struct(F.lit("plan").alias("stage"), F.col("ms").alias("duration_ms"))).alias("stage_timings"))
    durations = defaultdict(list)
    for time, ms in rows:
        durations[time.date() - dt.timedelta(days=time.weekday())].append(ms)
    found = rollups.latency_by_period(rollups.daily_latency_sketches(records)).collect()
    assert {r.period: r.samples for r in found} == {week: len(ms) for week, ms in durations.items()}
    for r in found:
        for share, value in ((.5, r.p50_ms), (.95, r.p95_ms), (.99, r.p99_ms)):
            assert abs(sum(ms <= value for ms in durations[r.period]) / r.samples - share) < 0.01


def test_distinct_counts_from_daily_sets(spark):
    rng = random.Random(4)
    rows = [(dt.date(2026, 3, 1) + dt.timedelta(days=rng.randint(0, 60)), rng.choice([*map(str, range(300)), None]), rng.choice("ab")) for _ in range(3000)]
    events = spark.createDataFrame(rows, "day date, id string, region string")
    path = new_run_dir(spark, "numbers")
    rollups.numbered(events.where("day < '2026-03-20'")).write.parquet(path)
    rollups.numbered(events, spark.read.parquet(path)).write.mode("append").parquet(path)  # later days bring new ids
    numbers = spark.read.parquet(path)
    assert numbers.count() == numbers.select("number").distinct().count() == events.where("id is not null").select("id").distinct().count()
    sets = rollups.daily_id_sets(events, numbers, ["region"])
    for grain in ("week", "month"):
        expected = events.groupBy(F.to_date(F.date_trunc(grain, "day")).alias("period"), "region").agg(F.count_distinct("id"))
        assert sorted(map(tuple, rollups.distinct_by_period(sets, ["region"], grain).collect())) == sorted(map(tuple, expected.collect()))
