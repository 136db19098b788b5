"""Settlement, status history, funnel, interest and conversion reports on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from orderlake import catalog
from orderlake.plans import sales
from orderlake.plans.metrics import MetricQueryError
from orderlake.plans.settlement import order_status_history, payment_settlement
from orderlake.sources.order_payloads import parsed_observations
from tests.payloads import RAW_SCHEMA, order, row


def _day(n):
    return dt.date(2026, 3, n)


def test_settlement(spark):
    orders = spark.createDataFrame(
        [("paid", "USD", "10"), ("refunded", "USD", "0"), ("unbacked", None, "5"), ("unknown", "USD", None)],
        "order_id string, currency_code string, total string").selectExpr(
        "order_id", "currency_code", "cast(total as decimal(18,2)) current_total_amount")
    payments = spark.createDataFrame(
        [("t1", "paid", "USD", 10, 0), ("t2", "paid", "EUR", 7, 0), ("t3", "refunded", "USD", 8, 0),
         ("t4", "refunded", "USD", 0, 8), ("t5", "unbacked", None, 5, 0)],
        "payment_transaction_id string, order_id string, currency_code string, c int, r int").selectExpr(
        "*", "cast(c as decimal(18,2)) collected_amount", "cast(r as decimal(18,2)) successful_refund_amount")
    refunds = spark.createDataFrame([("r1", "refunded", "USD", 8), ("r2", "unbacked", None, 2)],
                                    "refund_id string, order_id string, currency_code string, total_refunded_amount int")
    # r1 has two transactions, one of which returned money; r2 has one that did not.
    links = spark.createDataFrame([("r1", "t3"), ("r1", "t4"), ("r1", "t4"), ("r2", "t5")], "refund_id string, transaction_id string")
    found = {r.order_id: (r.collected_amount, r.refunded_amount, r.unbacked_refund_amount, r.open_amount, r.settled)
             for r in payment_settlement(orders, payments, refunds, links).collect()}
    assert found == {"paid": (10, 0, 0, 0, True), "refunded": (8, 8, 0, 0, True),
                     "unbacked": (5, 0, 2, 0, False), "unknown": (0, 0, 0, None, False)}


def test_status_history_follows_each_order_from_day_to_day(spark):
    seen = [("A", "2026-03-01T10:00:00Z", "pending", "10.00"), ("A", "2026-03-01T12:00:00Z", "PAID", "10.00"),
            ("A", "2026-03-04T00:00:00Z", "REFUNDED", None), ("A", "2026-03-05T10:00:00Z", "PAID", "4.00"),
            ("B", "2026-03-03T23:59:59Z", None, "7.00"), ("A", "2026-03-01T12:00:00Z", "PAID", "10.00")]
    raw = spark.createDataFrame([row(order(oid=o, updated=t, status=s, total=a), "2026-03-09T00:00:00Z") for o, t, s, a in seen], RAW_SCHEMA)
    got = {(r.snapshot_day, r.financial_status): (r.order_count, r.total_amount)
           for r in order_status_history(parsed_observations(raw)).collect()}
    ten, seven = Decimal("10.00"), Decimal("7.00")
    assert got == {(_day(1), "PAID"): (1, ten), (_day(2), "PAID"): (1, ten), (_day(3), "PAID"): (1, ten), (_day(3), None): (1, seven),
                   (_day(4), "REFUNDED"): (1, None), (_day(4), None): (1, seven), (_day(5), "PAID"): (1, Decimal("4.00")), (_day(5), None): (1, seven)}


def test_status_history_counts_every_order_seen_so_far(spark, small_dir):
    history = Counter()
    for r in catalog.order_status_history(spark, small_dir).collect():
        history[r.snapshot_day] += r.order_count
    first = {}
    for r in parsed_observations(catalog.read_table(spark, small_dir, "order_payloads")).select("o.id", "order_clock").collect():
        first[r.id] = min(first.get(r.id, r.order_clock.date()), r.order_clock.date())
    assert history and all(n == sum(day <= at for day in first.values()) for at, n in history.items())
    assert len(history) == (max(history) - min(history)).days + 1


def _events(spark, rows):
    return spark.createDataFrame(
        [(s, name, dt.datetime.fromisoformat(t), item) for s, name, t, item in rows],
        "session_id string, event_name string, event_time timestamp, item_id string")


def test_conversion_query_adds_up_and_refuses(spark, small_dir):
    model = catalog.semantic_model(spark, small_dir)
    rows = sales.conversion_metric_query(model).collect()
    days, months = Counter(), Counter()
    for r in rows:
        if r.grain != "week":
            into = months if r.grain == "month" else days
            into[r.metric_name, r.period_start.replace(day=1), r.store_region] += r.converted_orders * 10_000 + r.base_orders
    assert days == months and len(days) > 0
    daily = {r.metric_day: (r.base_orders, r.paid_24h) for r in catalog.lifecycle_conversion_rates(spark, small_dir).collect()}
    paid = Counter()
    for r in rows:
        if r.grain == "day" and r.metric_name == "order_to_paid_24h_conversion_rate":
            paid[r.period_start] += r.converted_orders
    assert {d: n for d, (_, n) in daily.items()} == {d: paid[d] for d in daily}
    day = max(daily)
    assert {r.period_start for r in sales.conversion_metric_query(model, grains=["day"], start=day, end=day).collect()} == {day}
    for wrong in ({"metrics": ["clicks"]}, {"grains": ["year"]}, {"start": day, "end": day - dt.timedelta(days=1)}):
        with pytest.raises(MetricQueryError):
            sales.conversion_metric_query(model, **wrong)
