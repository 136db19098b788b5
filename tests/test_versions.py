"""Business versions: collapsing sightings, A->B->A, idempotent merges, hashing."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.versions import merge_versions
from orderlake.plans.marts import CommerceMarts, CurrentState
from orderlake.plans.normalize import SPECS, version_table
from tests.payloads import RAW_SCHEMA, allocation, line, order, row


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_rollback_keeps_two_versions_and_current_returns(spark):
    a1 = order(status="OPEN", updated="2026-03-01T10:00:00Z")
    b = order(status="CLOSED", updated="2026-03-01T11:00:00Z")
    a2 = order(status="OPEN", updated="2026-03-01T12:00:00Z")
    raw = _raw(spark, [row(a1, "2026-03-01T10:00:10Z", "b1"), row(b, "2026-03-01T11:00:10Z", "b2"),
                       row(a2, "2026-03-01T12:00:10Z", "b3"),
                       row(a2, "2026-03-01T12:00:10Z", "b3")])  # a landing file loaded twice
    v = version_table(raw, "orders").orderBy("financial_status").collect()
    assert [r.financial_status for r in v] == ["CLOSED", "OPEN"]
    opened = v[1]
    assert str(opened.first_source_updated_at) == "2026-03-01 10:00:00"
    assert str(opened.last_source_updated_at) == "2026-03-01 12:00:00"
    assert opened.batch_id == "b3"
    cur = CommerceMarts(CurrentState(raw)).orders().collect()
    assert len(cur) == 1 and cur[0].financial_status == "OPEN"


def test_merge_is_idempotent_and_order_free(spark):
    docs = [order(status=s, updated=f"2026-03-0{i + 1}T10:00:00Z") for i, s in enumerate(["A", "B", "A"])]
    raw = _raw(spark, [row(d, f"2026-03-0{i + 1}T10:05:00Z", f"b{i}") for i, d in enumerate(docs)])
    spec = SPECS["orders"]
    v = version_table(raw, "orders")
    once = merge_versions(v, v, spec.key, spec.business)
    first, second = version_table(raw.limit(1), "orders"), version_table(raw.subtract(raw.limit(1)), "orders")
    split = merge_versions(second, first, spec.key, spec.business)
    cols = spec.key + spec.business + ["record_hash", "first_observed_at", "last_observed_at", "batch_id"]
    assert once.select(*cols).exceptAll(v.select(*cols)).count() == 0
    assert split.select(*cols).exceptAll(v.select(*cols)).count() == 0
    assert v.count() == 2


def test_unusable_payloads_are_ignored(spark):
    good = order(oid="gid://shop/Order/9")
    no_id = dict(order(), id=None)
    rows = [row(good, "2026-03-01T10:00:00Z"), row(no_id, "2026-03-01T10:00:00Z"),
            row(good, "2026-03-01T10:00:00Z", text='{"id":"gid://shop/Order/9","updatedAt":"2026-03-01T10:00:00Z","na')]
    assert version_table(_raw(spark, rows), "orders").count() == 1


def test_time_zones_and_no_zone(spark):
    d = order(updated="2026-03-01T18:00:00+08:00", created="2026-03-01T09:00:00")
    v = version_table(_raw(spark, [row(d, "2026-03-01T10:05:00Z")]), "orders").first()
    assert str(v.last_source_updated_at) == "2026-03-01 10:00:00"
    assert str(v.created_at) == "2026-03-01 09:00:00"


def test_record_hash_keeps_null_position(spark):
    d1 = order(oid="gid://shop/Order/1")
    d1["closedAt"], d1["cancelledAt"] = "2026-03-01T09:00:00Z", None
    d2 = order(oid="gid://shop/Order/1", updated="2026-03-01T11:00:00Z")
    d2["closedAt"], d2["cancelledAt"] = None, "2026-03-01T09:00:00Z"
    v = version_table(_raw(spark, [row(d1, "2026-03-01T10:05:00Z"), row(d2, "2026-03-01T11:05:00Z")]), "orders")
    assert v.select("record_hash").distinct().count() == 2


def test_nested_collections_explode_independently(spark):
    lines = [line("gid://shop/LineItem/1", allocations=[allocation("10.00", 0), allocation("2.50", 1, "CAD")]),
             line("gid://shop/LineItem/2", allocations=None), line("gid://shop/LineItem/3", allocations=[])]
    d = order(lines=lines, transactions=None)
    raw = _raw(spark, [row(d, "2026-03-01T10:05:00Z")])
    assert version_table(raw, "order_items").count() == 3
    alloc = version_table(raw, "discount_allocations").orderBy("discount_application_index").collect()
    assert [(a.currency_code, str(a.allocated_amount)) for a in alloc] == [("USD", "10.00"), ("CAD", "2.50")]
    assert version_table(raw, "transactions").count() == 0
    line_item = version_table(raw, "order_items").where(F.col("line_item_id").endswith("/1")).first()
    assert line_item.item_title == "  Sea Salt  "  # raw in versions, trimmed only in current tables
