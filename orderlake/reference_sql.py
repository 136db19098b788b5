"""Reference SQL of the jobs whose result plain SQL states directly.

Each statement is a ``.sql`` file beside the job's code, written for DuckDB
over the input tables registered as views under their table names; the tests
compare every job with its statement.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

#: job name -> SQL file (relative to the package)
FILES = {
    "item_dimension": "operators/item_dimension.sql",
    "store_dimension": "operators/store_dimension.sql",
    "partition_run_facts": "plans/partition_run_facts.sql",
    "eval_pass_rates": "plans/eval_pass_rates.sql",
    "audit_log_latest": "plans/audit_log_latest.sql",
    "stage_latency_percentiles": "plans/stage_latency_percentiles.sql",
    "request_rate_windows": "plans/request_rate_windows.sql",
    "latency_decomposition": "plans/latency_decomposition.sql",
    "orders_mart": "plans/orders_mart.sql",
    "order_items_mart": "plans/order_items_mart.sql",
    "overdue_partitions": "plans/overdue_partitions.sql",
    "partition_completeness": "plans/partition_completeness.sql",
    "recovery_decisions": "plans/recovery_decisions.sql",
    "usage_cost": "plans/usage_cost.sql",
    "run_usage_summary": "plans/run_usage_summary.sql",
    "failure_classification": "plans/failure_classification.sql",
    "raw_window_check": "plans/raw_window_check.sql",
    "version_reobservation_stats": "plans/version_reobservation_stats.sql",
    "sales_by_region": "plans/sales_by_region.sql",
    "sales_by_item_category": "plans/sales_by_item_category.sql",
    "dimension_value_listing": "plans/dimension_value_listing.sql",
    "order_lifecycle_snapshot": "plans/order_lifecycle_snapshot.sql",
    "lifecycle_order_violations": "plans/lifecycle_order_violations.sql",
    "lifecycle_milestone_counts": "plans/lifecycle_milestone_counts.sql",
    "lifecycle_conversion_rates": "plans/lifecycle_conversion_rates.sql",
    "refunds_mart": "plans/refunds_mart.sql",
    "refund_items_mart": "plans/refund_items_mart.sql",
    "daily_sales_metrics": "plans/daily_sales_metrics.sql",
    "sales_by_time_grain": "plans/sales_by_time_grain.sql",
    "order_cohort_net_sales": "plans/order_cohort_net_sales.sql",
    "refund_metrics_daily": "plans/refund_metrics_daily.sql",
    "anomaly_scan_daily": "plans/anomaly_scan_daily.sql",
    "payment_transactions_mart": "plans/payment_transactions_mart.sql",
    "payment_metrics_daily": "plans/payment_metrics_daily.sql",
    "multi_metric_query": "plans/multi_metric_query.sql",
    "fulfillment_current": "plans/fulfillment_current.sql",
    "fulfillments_mart": "plans/fulfillments_mart.sql",
    "fulfillment_items_mart": "plans/fulfillment_items_mart.sql",
    "fulfillment_events_mart": "plans/fulfillment_events_mart.sql",
    "fulfillment_metrics_daily": "plans/fulfillment_metrics_daily.sql",
    "line_item_discounts": "plans/line_item_discounts.sql",
    "not_null_violations": "plans/not_null_violations.sql",
    "orphan_child_rows": "plans/orphan_child_rows.sql",
    "duplicate_key_violations": "plans/duplicate_key_violations.sql",
    "period_over_period": "plans/period_over_period.sql",
    "year_over_year": "plans/year_over_year.sql",
    "latest_week": "plans/latest_week.sql",
    "breakdown_comparison": "plans/breakdown_comparison.sql",
    "top_movers": "plans/top_movers.sql",
    "driver_attribution": "plans/driver_attribution.sql",
    "anomaly_check": "plans/anomaly_check.sql",
    "anomaly_cause_gate": "plans/anomaly_cause_gate.sql",
    "scoped_metric_query": "plans/scoped_metric_query.sql",
    "decline_analysis": "plans/decline_analysis.sql",
}


#: Statements whose body reads the results of other statements: name -> those statements, in order.
#: The body is wrapped in common table expressions named after them.
USES = {
    "sales_by_region": ["order_items_mart", "store_dimension"],
    "sales_by_item_category": ["order_items_mart", "item_dimension"],
    "dimension_value_listing": ["order_items_mart", "item_dimension"],
    "lifecycle_order_violations": ["order_lifecycle_snapshot"],
    "lifecycle_milestone_counts": ["order_lifecycle_snapshot"],
    "lifecycle_conversion_rates": ["order_lifecycle_snapshot"],
    "refund_items_mart": ["order_items_mart", "refunds_mart"],
    "daily_sales_metrics": ["order_items_mart", "orders_mart", "refund_items_mart"],
    "sales_by_time_grain": ["order_items_mart", "orders_mart"],
    "order_cohort_net_sales": ["order_items_mart", "refund_items_mart"],
    "refund_metrics_daily": ["refunds_mart", "refund_items_mart"],
    "anomaly_scan_daily": ["order_items_mart", "store_dimension"],
    "payment_transactions_mart": ["orders_mart"],
    "payment_metrics_daily": ["orders_mart", "payment_transactions_mart"],
    "multi_metric_query": ["orders_mart", "order_items_mart", "payment_transactions_mart", "refunds_mart",
                           "store_dimension"],
    "fulfillments_mart": ["fulfillment_current", "orders_mart"],
    "fulfillment_items_mart": ["fulfillments_mart", "order_items_mart"],
    "fulfillment_events_mart": ["fulfillments_mart"],
    "fulfillment_metrics_daily": ["fulfillments_mart", "fulfillment_items_mart", "fulfillment_events_mart"],
    "not_null_violations": ["orders_mart", "order_items_mart", "payment_transactions_mart", "refunds_mart", "refund_items_mart",
                            "fulfillments_mart", "fulfillment_items_mart", "fulfillment_events_mart", "order_lifecycle_snapshot"],
    "duplicate_key_violations": ["orders_mart", "order_items_mart", "line_item_discounts", "payment_transactions_mart",
                                 "refunds_mart", "refund_items_mart", "fulfillments_mart", "fulfillment_items_mart",
                                 "fulfillment_events_mart", "order_lifecycle_snapshot", "item_dimension",
                                 "store_dimension"],
    "period_over_period": ["order_items_mart", "orders_mart", "refund_items_mart"],
    "year_over_year": ["order_items_mart", "orders_mart", "refund_items_mart"],
    "breakdown_comparison": ["order_items_mart", "store_dimension", "latest_week"],
    "top_movers": ["order_items_mart", "item_dimension", "latest_week"],
    "driver_attribution": ["order_items_mart", "store_dimension", "item_dimension", "latest_week"],
    "anomaly_check": ["order_items_mart", "orders_mart", "latest_week"],
    "anomaly_cause_gate": ["anomaly_scan_daily"],
    "scoped_metric_query": ["order_items_mart", "store_dimension", "latest_week"],
    "decline_analysis": ["order_items_mart", "orders_mart", "refund_items_mart", "refunds_mart", "store_dimension",
                         "item_dimension", "latest_week"],
    "orphan_child_rows": ["orders_mart", "order_items_mart", "payment_transactions_mart", "refunds_mart", "refund_items_mart",
                            "fulfillments_mart", "fulfillment_items_mart", "fulfillment_events_mart"],
}


def _read(name: str) -> str:
    with open(os.path.join(_HERE, FILES[name]), encoding="utf-8") as f:
        return f.read()


def statement(name: str) -> str:
    body = _read(name)
    uses = USES.get(name)
    if not uses:
        return body
    ctes = ",\n".join(f"{u} AS (\n{statement(u)}\n)" for u in uses)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in FILES}
