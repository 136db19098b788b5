"""Reports build the stored tables that they use, and no others. All orders are made up."""

from __future__ import annotations

import pytest

from orderlake import catalog
from orderlake.plans.normalize import SPECS
from orderlake.tables import read_table
from tests.payloads import RAW_SCHEMA, line, order, row, transaction


@pytest.fixture
def folder(spark, small_dir, tmp_path):
    """One made-up order; the masters have no rows."""
    doc = order(lines=[line()], transactions=[transaction()])
    spark.createDataFrame([row(doc, "2026-03-01T10:05:00Z")], RAW_SCHEMA).write.parquet(f"{tmp_path}/order_payloads.parquet")
    for name in ("store_changes", "item_changes"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(("report", "used"), [
    ("sales_by_item_category", {"orders", "order_items", "discount_allocations"}),
    ("anomaly_check", {"orders", "order_items", "discount_allocations"}),
    ("payment_metrics_daily", {"orders", "transactions"}),
    ("lifecycle_conversion_rates", {"orders", "transactions", "refunds", "fulfillments", "fulfillment_events"}),
    ("conversion_metric_query", {"orders", "transactions", "refunds", "fulfillments", "fulfillment_events"}),
])
def test_only_tables_in_use_are_built(spark, folder, report, used):
    assert getattr(catalog, report)(spark, folder).count() > 0
    state = catalog.shared_marts(spark, read_table(spark, folder, "order_payloads"), f"{folder}/order_payloads.parquet").state
    assert {name for name in SPECS if state.table(name).loads()} == used
