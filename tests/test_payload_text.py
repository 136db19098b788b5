"""Order documents and messages with odd fields, and text that only looks like JSON. All input is made up."""

from __future__ import annotations

import json

import pytest

from orderlake.functions.columns import json_object
from orderlake.plans.checks import raw_payload_audit
from orderlake.plans.normalize import version_table
from tests.payloads import RAW_SCHEMA, line, order, row

NOT_ONE_OBJECT = ["{'id': '1'}", '{"id": "1"},"x":1', '{"id": "1"},"content":{"id": "2"}', '{"id": "1"}],[{"id": "2"}', '{"id": "1"} tail', '{"id": "1"}{"id": "2"}', '{"id": "1"', '[{"id": "1"}]', '"id"', "", None]


def test_only_one_whole_object_is_json(spark):
    texts = spark.createDataFrame([(t,) for t in [*NOT_ONE_OBJECT, ' {"id": 1, "other": [2]} ']], "t string")
    found = texts.select("t", json_object("t", "struct<id: string>").alias("o")).where("o is not null").collect()
    assert [(r.t, r.o.id) for r in found] == [(' {"id": 1, "other": [2]} ', "1")]


@pytest.mark.parametrize("quantity, read", [("3", 3), (3, 3), (3.5, None), ({"n": 3}, None), ([3], None)])
def test_odd_quantity_keeps_the_document(spark, quantity, read):
    doc = order(lines=[line(qty=quantity), line(lid="gid://shop/LineItem/2", qty=2)])
    doc["customer"] = ["not an object"]
    raw = spark.createDataFrame([row(doc, "2026-03-01T10:00:10Z")], RAW_SCHEMA)
    assert [r.quantity for r in version_table(raw, "order_items").orderBy("line_item_id").collect()] == [read, 2]
    assert [r.store_id for r in version_table(raw, "orders").collect()] == [None]
    assert raw_payload_audit(raw).count() == 0


def test_an_update_time_needs_a_date(spark):
    times = ["10:00", "2026-03-01", "T10:00Z", "2026-03-01T10:00"]
    rows = [row(None, "2026-03-01T10:00:10Z", text=json.dumps(order(oid=str(n), updated=text))) for n, text in enumerate(times)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    assert sorted(r.order_id for r in version_table(raw, "orders").collect()) == ["1", "3"]
