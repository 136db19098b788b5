"""Landing files without usable rows, and options and columns of the message broker. All input is made up."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake import catalog
from orderlake.session import new_run_dir
from orderlake.sources.broker import broker_options
from tests.payloads import RAW_SCHEMA, order, row


def test_a_load_reports_what_it_wrote(spark):
    folder = new_run_dir(spark, "landing")
    rows = [row(order(), "2026-03-01T10:00:10Z"), row(order(oid="2"), "2026-03-01T09:59:59Z"), row(order(oid="3"), "2026-03-01T10:00:10Z", batch=None),
            row(None, "2026-03-01T10:00:10Z", text="{")]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{folder}/order_payloads.parquet")
    assert {r.measure: r.row_count for r in catalog.raw_load_report(spark, folder).collect()} == {
        "rows": 3, "without_extracted_at": 0, "without_batch_id": 1, "extracted_before_update": 1, "refused": 1}


def test_broker_options():
    assert broker_options(["a:9092", "b:9092"], "behavior", most_per_batch=5000) == {
        "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "behavior", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "5000"}
    secret = broker_options(["a:9092"], "behavior", login=("reader", 'made"up'))["kafka.sasl.jaas.config"]  # a made-up login
    assert secret.endswith('username="reader" password="made\\"up";')
    with pytest.raises(ValueError, match="topic"):
        broker_options(["a:9092"], "")
