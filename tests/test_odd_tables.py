"""The odd tables (nulls, repeated rows, repeated keys) through the stream oracle and the mart checks."""

from __future__ import annotations

from orderlake import catalog
from orderlake.plans import checks
from orderlake.tables import read_table


def test_marts_have_unique_keys_and_required_columns_on_odd_tables(spark, odd_dir):
    marts = catalog.semantic_model(spark, odd_dir).marts
    assert checks.duplicate_key_violations(marts).count() == 0
    assert checks.not_null_violations(marts).where("column_name <> 'store_id'").count() == 0
    v = catalog.order_versions(spark, odd_dir)
    assert v.groupBy("order_id", "record_hash").count().where("count > 1").count() == 0
