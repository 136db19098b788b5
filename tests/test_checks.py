"""Violation sets of the data-quality checks on made-up marts with known defects."""

from __future__ import annotations

from orderlake.plans import checks
from orderlake.plans.marts import CommerceMarts, CurrentState
from orderlake.plans.normalize import versions_of
from orderlake.tables import read_table
from tests.payloads import RAW_SCHEMA, fulfillment, line, order, row


def test_not_null_and_lifecycle_violations(spark):
    bad = order(oid="gid://shop/Order/2", store=None, lines=[line(lid="gid://shop/LineItem/2", product=None)],
                fulfillments=[fulfillment(fid="gid://shop/Fulfillment/2", in_transit="2026-03-02T10:00:00Z",
                                          delivered="2026-03-01T10:00:00Z", line_id="gid://shop/LineItem/2")])
    raw = spark.createDataFrame([row(bad, "2026-03-05T00:00:00Z")], RAW_SCHEMA)
    m = CommerceMarts(CurrentState(raw))
    nn = {(r.table_name, r.column_name) for r in checks.not_null_violations(m).collect()}
    assert nn == {("orders_mart", "store_id"), ("order_items_mart", "item_id")}
    v = checks.lifecycle_order_violations(m.order_lifecycle_snapshot()).collect()
    assert [(r.order_id, r.violation_count) for r in v] == [("gid://shop/Order/2", 1)]
    assert checks.duplicate_key_violations(m).count() == 0
    assert checks.orphan_child_rows(m).count() == 0


def test_payload_audit_finds_reference_problems(spark):
    doc = order(lines=[line(lid="L1"), line(lid="L1")],
                fulfillments=[fulfillment(fid="F1", line_id="L9")])
    doc["refunds"] = [{"id": "R1", "createdAt": None, "processedAt": None, "updatedAt": None, "totalRefundedSet": None,
                       "refundLineItems": {"nodes": [{"id": "RL1", "quantity": 1, "lineItem": {"id": "L1"}}]},
                       "transactions": {"nodes": [{"id": "T404"}]}}]
    doc["fulfillments"][0]["events"] = {"nodes": [{"id": "E1", "status": "delivered", "happenedAt": None}]}
    rows = [row(doc, "2026-03-05T00:00:00Z"), row(order(), "2026-03-05T00:00:00Z", text="{not json")]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {(r.problem, r.offending_id) for r in checks.raw_payload_audit(raw).collect()}
    assert got == {("duplicate_line_item_id", "L1"), ("fulfillment_line_item_unknown_line_item", "L9"),
                   ("refund_unknown_transaction", "T404"), ("event_missing_happened_at", "E1"),
                   ("invalid_json", None)}


def test_result_set_diff_reports_every_kind(spark):
    left = spark.createDataFrame([("2026-03-01 10:00:00", 1.0), ("2026-03-02 00:00:00", 2.0)], "t string, v double")
    right = spark.createDataFrame([("2026-03-01 00:00:00", 1.0), ("2026-03-03 00:00:00", 5.0)], "t string, v double")
    left = left.selectExpr("cast(t as timestamp) t", "v")
    right = right.selectExpr("cast(t as timestamp) t", "v")
    got = {(r.key_value, r.problem) for r in checks.result_set_diff(left, right, ["t"], ["v"], day_keys=("t",)).collect()}
    assert got == {("2026-03-02", "missing_right"), ("2026-03-03", "missing_left")}


def test_result_set_diff_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1.0), ("a", 2.0)], "k string, v double")
    right = spark.createDataFrame([(None, 1.0), ("a", 3.0)], "k string, v double")
    got = [(r.key_value, r.problem) for r in checks.result_set_diff(left, right, ["k"], ["v"]).collect()]
    assert got == [("a", "value_differs")]


def test_a_second_load_does_not_parse_the_documents_again(spark, small_dir, monkeypatch):
    collapsed = []
    monkeypatch.setattr(checks, "versions_of", lambda rows, name: collapsed.append(rows) or versions_of(rows, name))
    twice = checks.loaded_twice(read_table(spark, small_dir, "order_payloads"), "refunds")
    assert len(collapsed) == 2 and not any("from_json" in rows._jdf.queryExecution().analyzed().toString() for rows in collapsed)
    assert twice.count() == twice.select("refund_id", "record_hash").distinct().count() > 0
