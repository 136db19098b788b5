"""Marts and the lifecycle snapshot on hand-built orders with known answers."""

from __future__ import annotations

from decimal import Decimal

from orderlake.plans.marts import CommerceMarts, CurrentState
from tests.payloads import RAW_SCHEMA, allocation, fulfillment, line, order, row, transaction


def _marts(spark, docs):
    raw = spark.createDataFrame([row(d, "2026-03-05T00:00:00Z") for d in docs], RAW_SCHEMA)
    return CommerceMarts(CurrentState(raw))


def test_discount_from_allocations_and_currency_match(spark):
    # the line's own discount field says 0.00; the allocation is the truth
    d = order(lines=[line(allocations=[allocation("10.00", 0), allocation("3.00", 1, "EUR")])])
    m = _marts(spark, [d])
    r = m.order_items().first()
    assert r.gross_sales_amount == Decimal("100.00")
    assert r.discount_amount == Decimal("10.00")
    assert r.sales_before_reversal_amount == Decimal("90.00")
    assert r.item_title == "Sea Salt"
    assert m.line_item_discounts().count() == 2


def test_null_is_test_differs_between_payments_and_snapshot(spark):
    d = order(lines=[line()], transactions=[transaction(test=None, kind="SALE")])
    m = _marts(spark, [d])
    p = m.payment_transactions().first()
    assert p.collected_amount == Decimal("0.00") and p.successful_collection_flag == 0
    s = m.order_lifecycle_snapshot().first()
    assert s.paid_flag == 1 and s.successful_collection_count == 1


def test_guarded_lead_times_and_earliest_milestones(spark):
    events = [{"id": "e1", "status": "in_transit", "createdAt": "2026-03-02T09:40:00Z",
               "happenedAt": "2026-03-02T09:30:00Z"},
              {"id": "e2", "status": "delivered", "createdAt": "2026-03-02T08:00:00Z",
               "happenedAt": "2026-03-02T08:00:00Z"}]
    f = fulfillment(in_transit="2026-03-02T10:00:00Z", delivered="2026-03-02T09:00:00Z", events=events)
    d = order(lines=[line()], fulfillments=[f])
    m = _marts(spark, [d])
    fm = m.fulfillments().first()
    assert fm.time_to_ship_minutes == 25 * 60.0  # order 09:00 on day 1 -> in transit 10:00 on day 2
    assert fm.delivery_duration_minutes is None  # delivered before in transit
    s = m.order_lifecycle_snapshot().first()
    assert str(s.first_in_transit_at) == "2026-03-02 09:30:00"  # event earlier than the fulfillment field
    assert str(s.first_delivered_at) == "2026-03-02 08:00:00"
    assert s.fulfillment_count == 1 and s.delivered_fulfillment_count == 1
    ev = m.fulfillment_events().orderBy("event_time").collect()
    assert [e.event_status for e in ev] == ["DELIVERED", "IN_TRANSIT"]


def test_children_without_rows_give_zero_counts(spark):
    m = _marts(spark, [order(lines=[line()], transactions=[])])
    s = m.order_lifecycle_snapshot().first()
    assert (s.refund_count, s.fulfillment_count, s.paid_flag) == (0, 0, 0)
    assert s.time_to_pay_minutes is None
