"""Stored tables: merges, refused schemas, and plans without a shuffle on the key. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.storage import SchemaChangeError
from orderlake.operators.stored import BucketedTable, DayTable, ddl
from orderlake.plans.normalize import version_table, versions_from_parsed
from orderlake.plans.store import StoredMarts, StoredState, buckets_for
from orderlake.session import new_run_dir
from orderlake.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def state(spark, small_dir):
    return StoredState(read_table(spark, small_dir, "order_payloads"), new_run_dir(spark, "store"))


@pytest.mark.parametrize("name", ["orders", "discount_allocations"])
def test_versions_are_merged_and_read_without_a_shuffle(spark, state, name):
    before = sorted(state.versions(name).collect(), key=str)
    assert before and "Exchange" not in plan(state.current(name))
    state.merge(name, versions_from_parsed(state.observations(), name))
    assert len(state.table(name).loads()) == 2
    assert sorted(state.versions(name).collect(), key=str) == before
    state.compact(name)
    assert sorted(state.versions(name).collect(), key=str) == before
    assert "Exchange" not in plan(state.current(name))


def test_schema_gate(spark):
    table = BucketedTable(spark, new_run_dir(spark, "gate"), ["k"], 2)
    table.append(spark.createDataFrame([("a", 1)], "k string, n int"))
    table.append(spark.createDataFrame([("a", 2, "new")], "k string, n int, more string"))
    with pytest.raises(SchemaChangeError):
        table.append(spark.createDataFrame([("a", "3")], "k string, n string"))
    assert sorted(map(tuple, table.read().collect()), key=str) == [("a", 1, None), ("a", 2, "new")]


def test_a_merge_rewrites_only_the_days_it_touches(spark):
    table = DayTable(spark, new_run_dir(spark, "days"), "t", ["k"])
    rows = lambda *r: spark.createDataFrame(list(r), "k string, t string, n int").withColumn("t", F.to_timestamp("t"))
    table.merge(rows(("a", "2026-01-01", 1), ("b", "2026-01-01", 1), ("c", "2026-01-02", 1), ("d", "2026-01-03", 1), ("e", None, 1)))
    first = table.partitions()
    table.merge(rows(("a", "2026-01-02", 2), ("d", "2026-01-04", 2), ("e", None, 2)))
    found = {(r.k, str(r.t)[:10], r.n) for r in table.read(ddl(rows())).collect()}
    assert found == {("a", "2026-01-02", 2), ("b", "2026-01-01", 1), ("c", "2026-01-02", 1), ("d", "2026-01-04", 2), ("e", "None", 2)}
    assert "business_day=2026-01-03" not in table.partitions()
    table.merge(rows(("c", "2026-01-02", 3)))
    kept = table.partitions()
    table.merge(rows())
    assert table.partitions() == kept and kept["business_day=2026-01-01"] != first["business_day=2026-01-01"]


def test_marts_keep_their_rows(spark, state):
    marts = StoredMarts(state)
    assert marts.order_items().count() == state.current("order_items").count()
    assert "PartitionFilters" in plan(marts.order_items())


def test_a_version_table_parses_only_its_part_of_the_documents(spark, small_dir):
    parsed = version_table(read_table(spark, small_dir, "order_payloads"), "transactions")._jdf.queryExecution().analyzed().toString()
    assert "parentTransaction" in parsed and "lineItem" not in parsed and "displayFinancialStatus" not in parsed


def test_buckets_grow_with_the_input(spark):
    sizes = [spark.range(n << 20) for n in (1, 64, 512)]  # eight bytes a row
    assert [buckets_for(rows) for rows in sizes] == [8, 32, 256]
