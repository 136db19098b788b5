"""Conversions against a search over all pairs. All events are made up."""

from __future__ import annotations

import datetime as dt
import random

from orderlake.plans.conversion import matched_conversions, view_to_purchase


def test_each_conversion_meets_the_latest_base_event(spark):
    rng, start = random.Random(3), dt.datetime(2026, 3, 1)
    some = lambda n: [(rng.choice(["a", "b", "c", None]), start + dt.timedelta(hours=rng.randint(0, 400)) if rng.random() < .95 else None)
                      for _ in range(n)]
    base, conversions = some(60), some(80)
    frames = [spark.createDataFrame(rows, "who string, time timestamp") for rows in (base, conversions)]
    found = matched_conversions(*frames, ["who"], 3 * 86_400).collect()
    expected = []
    for who, time in conversions:
        if who and time:
            earlier = [t for w, t in base if w == who and t and time - dt.timedelta(days=3) <= t <= time]
            expected.append((who, time, max(earlier, default=None)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_views_and_purchases_by_day(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    events = [("u", "product_view", at(1, 9)), ("u", "product_view", at(2, 9)), ("u", "purchase", at(2, 10)), ("u", "purchase", at(2, 11)),
              ("v", "product_view", at(1, 9)), ("v", "purchase", at(9, 9)), ("", "product_view", at(1, 9)), ("w", "purchase", at(1, 9))]
    rows = view_to_purchase(spark.createDataFrame(events, "user_id string, event_name string, event_time timestamp")).orderBy("metric_day")
    assert [(str(r.metric_day), r.base_events, r.conversions, r.conversion_rate) for r in rows.collect()] == [
        ("2026-03-01", 2, 0, 0.0), ("2026-03-02", 1, 2, 2.0)]
