"""Metric registry: compiled queries, refusals, limits, spines and seeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.plans import sales
from orderlake.plans.metrics import REGISTRY, MetricQuery, MetricQueryError, metric_frame, time_spine_daily
from orderlake.sources.seeds import STORE_SEED_SCHEMA, read_seed


@pytest.fixture(scope="module")
def model(spark, mid_dir):
    return catalog.semantic_model(spark, mid_dir)


def test_registry_has_all_metric_kinds():
    assert len(REGISTRY) == 34


def test_fan_out_is_refused(model):
    with pytest.raises(MetricQueryError):
        metric_frame(model, MetricQuery(["order_count"], group_by=["item_category"]))


def test_limit_contract(model):
    with pytest.raises(MetricQueryError):
        metric_frame(model, MetricQuery(["gross_sales"], limit=2))
    rows = metric_frame(model, MetricQuery(["gross_sales"], grain="month", limit=50)).collect()
    assert 0 < len(rows) <= 50
    with pytest.raises(MetricQueryError):
        MetricQuery(["gross_sales"], limit=51).validate()


def test_derived_equals_its_inputs(model):
    d = sales.daily_sales_metrics(model).collect()
    for r in d:
        assert r.activity_net_sales == r.sales_before_reversal - r.sales_reversal_amount
        if r.order_count:
            assert abs(r.average_order_value - float(r.sales_before_reversal) / r.order_count) < 1e-9
    days = sorted(r.metric_day for r in d)
    assert days == [days[0] + dt.timedelta(k) for k in range(len(days))]  # a spine: no gaps, no repeats


def test_scoped_query_refusals(model, spark):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    with pytest.raises(MetricQueryError):
        sales.scoped_metric_query(model, "gross_sales", "No Such Region", start, end)
    with pytest.raises(MetricQueryError):
        sales.scoped_metric_query(model, "gross_sales", "West", start, end, filters={"store_region": "South"})
    with pytest.raises(MetricQueryError):
        sales.scoped_metric_query(model, "gross_sales", "West", dt.date(2025, 1, 1), dt.date(2026, 1, 2))
    ok = sales.scoped_metric_query(model, "gross_sales", "West", start, end).collect()
    assert all(start <= r.metric_day <= end for r in ok)


def test_conversion_window_is_half_open(spark):
    from orderlake.plans.marts import CommerceMarts, CurrentState
    from orderlake.plans.metrics import SemanticModel
    from tests.payloads import RAW_SCHEMA, line, order, row, transaction

    on_edge = order(oid="o1", created="2026-03-01T09:00:00Z", lines=[line(lid="l1")],
                    transactions=[transaction(tid="t1", created="2026-03-02T09:00:00Z")])
    inside = order(oid="o2", created="2026-03-01T10:00:00Z", lines=[line(lid="l2")],
                   transactions=[transaction(tid="t2", created="2026-03-02T09:59:59Z")])
    raw = spark.createDataFrame([row(on_edge, "2026-03-05T00:00:00Z"), row(inside, "2026-03-05T00:00:00Z")], RAW_SCHEMA)
    r = sales.lifecycle_conversion_rates(SemanticModel(CommerceMarts(CurrentState(raw)))).first()
    assert (r.base_orders, r.paid_24h, r.order_to_paid_24h_rate) == (2, 1, 0.5)


def test_time_spine_and_seed(spark, tmp_path):
    spine = time_spine_daily(spark)
    assert spine.count() == (dt.date(2030, 12, 31) - dt.date(2020, 1, 1)).days + 1
    d = str(tmp_path)
    with open(f"{d}/stores.csv", "w") as f:
        f.write("store_id,store_name,region,state,country\ns1,Corner,West,CA,US\n")  # made-up seed row
    s = read_seed(spark, f"{d}/stores.csv", STORE_SEED_SCHEMA).collect()
    assert [(r.store_id, r.region) for r in s] == [("s1", "West")]
    assert spine.where(F.col("date_day") == "2024-02-29").count() == 1


def test_null_dimension_value_is_one_group_across_facts(spark):
    from orderlake.plans.marts import CommerceMarts, CurrentState
    from orderlake.plans.metrics import SemanticModel
    from tests.payloads import RAW_SCHEMA, line, order, row

    docs = [order(oid=f"o{i}", created="2026-03-01T09:00:00Z", lines=[line(lid=f"l{i}")]) for i in range(3)]
    raw = spark.createDataFrame([row(d, "2026-03-05T00:00:00Z") for d in docs], RAW_SCHEMA)
    stores = spark.createDataFrame([], "store_id string, store_name string, region string, state string, "
                                       "country string")  # no store matches: every region is NULL
    model = SemanticModel(CommerceMarts(CurrentState(raw)), stores, None)
    rows = metric_frame(model, MetricQuery(["gross_sales", "order_count"], group_by=["store_region"])).collect()
    assert len(rows) == 1 and rows[0].store_region is None and rows[0].order_count == 3
