"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Parameters that a report needs (date windows, limits) default to values
derived from the data itself, e.g. the latest week of order activity, so a
job works on any folder with the expected tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.changelog import item_dimension as _item_dimension
from orderlake.operators.changelog import store_dimension as _store_dimension
from orderlake.plans import audit as _audit
from orderlake.plans import checks as _quality
from orderlake.plans import compare as _compare
from orderlake.plans import conversion as _conversion
from orderlake.plans import interest as _interest
from orderlake.plans import knowledge as _knowledge
from orderlake.plans import layout as _layout
from orderlake.plans import ledger as _ledger
from orderlake.plans import operations as _ops
from orderlake.plans import refresh as _refresh
from orderlake.plans import resolution as _resolution
from orderlake.plans import sales
from orderlake.plans import rollups as _rollups
from orderlake.plans import serving as _serving
from orderlake.plans import settlement as _settlement
from orderlake.plans.daily_job import DailyCommerceJob
from orderlake.plans.marts import MART_NAMES
from orderlake.plans.metrics import SemanticModel
from orderlake.plans.store import StoredMarts, buckets_for, shared_marts
from orderlake.session import apply_conf, new_run_dir
from orderlake.sources import landing as _landing
from orderlake.streaming import behavior as _behavior
from orderlake.streaming import changelog as _changelog_stream
from orderlake.streaming import restart as _restart
from orderlake.tables import read_table, spread


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return spread(read_table(spark, data_dir, "order_payloads"))


def _marts(spark: SparkSession, data_dir: str) -> StoredMarts:
    """The stored marts and version tables of a data folder, shared by all reports on it."""
    return shared_marts(spark, _raw(spark, data_dir), f"{data_dir.rstrip('/')}/order_payloads.parquet")


def _marts_with(spark: SparkSession, data_dir: str, *names: str) -> StoredMarts:
    """The stored marts, with those named (by default all) built side by side where they are missing."""
    marts = _marts(spark, data_dir)
    marts.load(names or MART_NAMES)
    return marts


def _stores(spark, data_dir):
    apply_conf(spark)
    return _store_dimension(read_table(spark, data_dir, "store_changes"))


def _items(spark, data_dir):
    apply_conf(spark)
    return _item_dimension(read_table(spark, data_dir, "item_changes"))


def semantic_model(spark: SparkSession, data_dir: str, *marts: str) -> SemanticModel:
    """Metrics over the stored marts. Those a report uses are named, so that no others are built for it."""
    return SemanticModel(_marts_with(spark, data_dir, *(marts or ("orders", "order_items", "refunds", "refund_items"))),
                         _stores(spark, data_dir), _items(spark, data_dir))


def latest_order_day(spark: SparkSession, data_dir: str) -> dt.date:
    """Latest UTC order creation day in the observations (one scalar, used to place report windows)."""
    return order_versions(spark, data_dir).agg(F.max(F.to_date("created_at"))).first()[0]


# ------------------------------------------------------------ versions


def order_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("orders")


def line_item_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("order_items")


def discount_allocation_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("discount_allocations")


def transaction_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("transactions")


def refund_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("refunds")


def refund_line_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("refund_items")


def refund_transaction_links(spark, data_dir):
    return _marts(spark, data_dir).state.versions("refund_transactions")


def fulfillment_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("fulfillments")


def fulfillment_line_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("fulfillment_items")


def fulfillment_event_versions(spark, data_dir):
    return _marts(spark, data_dir).state.versions("fulfillment_events")


# ------------------------------------------------------------ current state and marts


def item_dimension(spark, data_dir):
    return _items(spark, data_dir)


def store_dimension(spark, data_dir):
    return _stores(spark, data_dir)


def orders_mart(spark, data_dir):
    return _marts(spark, data_dir).orders()


def line_item_discounts(spark, data_dir):
    return _marts(spark, data_dir).line_item_discounts()


def order_items_mart(spark, data_dir):
    return _marts_with(spark, data_dir, "orders", "order_items").order_items()


def payment_transactions_mart(spark, data_dir):
    return _marts(spark, data_dir).payment_transactions()


def refunds_mart(spark, data_dir):
    return _marts(spark, data_dir).refunds()


def refund_items_mart(spark, data_dir):
    return _marts(spark, data_dir).refund_items()


def fulfillments_mart(spark, data_dir):
    return _marts(spark, data_dir).fulfillments()


def fulfillment_items_mart(spark, data_dir):
    return _marts(spark, data_dir).fulfillment_items()


def fulfillment_events_mart(spark, data_dir):
    return _marts(spark, data_dir).fulfillment_events()


def order_lifecycle_snapshot(spark, data_dir):
    return _marts_with(spark, data_dir, "order_lifecycle_snapshot").order_lifecycle_snapshot()


# ------------------------------------------------------------ metrics


def daily_sales_metrics(spark, data_dir):
    return sales.daily_sales_metrics(semantic_model(spark, data_dir))


def sales_by_region(spark, data_dir):
    return sales.sales_by_region(semantic_model(spark, data_dir, "orders", "order_items"))


def sales_by_item_category(spark, data_dir):
    return sales.sales_by_item_category(semantic_model(spark, data_dir, "orders", "order_items"))


def sales_by_time_grain(spark, data_dir):
    return sales.sales_by_time_grain(semantic_model(spark, data_dir, "orders", "order_items"))


def payment_metrics_daily(spark, data_dir):
    return sales.payment_metrics_daily(semantic_model(spark, data_dir, "orders", "payment_transactions"))


def refund_metrics_daily(spark, data_dir):
    return sales.refund_metrics_daily(semantic_model(spark, data_dir))


def order_cohort_net_sales(spark, data_dir):
    return sales.order_cohort_net_sales(semantic_model(spark, data_dir))


def fulfillment_metrics_daily(spark, data_dir):
    return sales.fulfillment_metrics_daily(semantic_model(spark, data_dir))


def lifecycle_milestone_counts(spark, data_dir):
    return sales.lifecycle_milestone_counts(semantic_model(spark, data_dir, "order_lifecycle_snapshot"))


def lifecycle_conversion_rates(spark, data_dir):
    return sales.lifecycle_conversion_rates(semantic_model(spark, data_dir, "order_lifecycle_snapshot"))


def conversion_metric_query(spark, data_dir):
    """The three conversion rates by day, week and month and store region, over all orders."""
    return sales.conversion_metric_query(semantic_model(spark, data_dir, "order_lifecycle_snapshot"))


def payment_settlement(spark, data_dir):
    """Collected, refunded and open amounts of every order."""
    m = _marts(spark, data_dir)
    return _settlement.payment_settlement(m.orders(), m.payment_transactions(), m.refunds(), m.state.versions("refund_transactions"))


def order_status_history(spark, data_dir):
    """Orders per payment and shipping status at the end of every day."""
    return _settlement.order_status_history(_marts(spark, data_dir).state.observations(["order"]))


def multi_metric_query(spark, data_dir):
    return sales.multi_metric_query(semantic_model(spark, data_dir))


def scoped_metric_query(spark, data_dir):
    """gross_sales by day for the busiest store region over the 90 days up to the latest order day."""
    model = semantic_model(spark, data_dir)
    region = (model.marts.order_items().join(model.stores, "store_id").where(F.col("region").isNotNull())
              .groupBy("region").count().orderBy(F.desc("count"), "region").first()[0])
    end = latest_order_day(spark, data_dir)
    return sales.scoped_metric_query(model, "gross_sales", region, end - dt.timedelta(days=89), end)


def ordering_stores_by_month(spark, data_dir):
    """How many different stores of each region ordered in a month, from the sets of stores that are kept per day."""
    orders = _marts(spark, data_dir).orders().join(_stores(spark, data_dir).select("store_id", "region"), "store_id", "left")
    events = orders.select(F.to_date("order_time").alias("day"), F.col("store_id").alias("id"), "region")
    run = new_run_dir(spark, "ordering_stores")
    _rollups.numbered(events).write.parquet(f"{run}/numbers")
    _rollups.daily_id_sets(events, spark.read.parquet(f"{run}/numbers"), ["region"]).write.parquet(f"{run}/days")
    return _rollups.distinct_by_period(spark.read.parquet(f"{run}/days"), ["region"], "month")


def dimension_value_listing(spark, data_dir):
    return sales.dimension_value_listing(semantic_model(spark, data_dir), "item_category", limit=25)


# ------------------------------------------------------------ raw load and checks


def raw_order_load(spark, data_dir):
    """Load every landing file into a fresh raw table and return the table's rows."""
    lines = _raw(spark, data_dir).select("extracted_at", "batch_id", "source_file", "payload")
    accepted, refused = _landing.split_loads(lines)
    run = new_run_dir(spark, "raw_order_load")
    _landing.write_raw(accepted, refused, f"{run}/raw", f"{run}/quarantine")
    return spark.read.schema(accepted.schema).parquet(f"{run}/raw").select(*_landing.RAW_COLUMNS)


def raw_load_report(spark, data_dir):
    """Load every landing file and report what the load saw: ``measure, row_count``."""
    lines = _raw(spark, data_dir).select("extracted_at", "batch_id", "source_file", "payload")
    run = new_run_dir(spark, "raw_load_report")
    seen = _landing.load_lines(lines, f"{run}/raw", f"{run}/quarantine")
    return spark.createDataFrame(sorted(seen.items()), "measure string, row_count bigint")


def latest_source_day_window(spark, data_dir):
    """[latest order_updated_at day - 5 minutes, next day): the most recent daily source window."""
    last = _raw(spark, data_dir).agg(F.max(F.to_date("order_updated_at"))).first()[0]
    start = dt.datetime.combine(last, dt.time(0), tzinfo=dt.timezone.utc) - dt.timedelta(minutes=5)
    return start, dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)


def raw_window_check(spark, data_dir):
    start, end = latest_source_day_window(spark, data_dir)
    return _quality.raw_window_check(_raw(spark, data_dir), start, end)


def version_idempotency_check(spark, data_dir):
    start, end = latest_source_day_window(spark, data_dir)
    return _quality.version_idempotency_check(_raw(spark, data_dir), start, end)


def table_row_counts(spark, data_dir):
    return _quality.table_row_counts(_raw(spark, data_dir))


def raw_payload_audit(spark, data_dir):
    return _quality.raw_payload_audit(_raw(spark, data_dir))


def version_reobservation_stats(spark, data_dir):
    return _quality.version_reobservation_stats(order_versions(spark, data_dir))


def not_null_violations(spark, data_dir):
    return _quality.not_null_violations(_marts_with(spark, data_dir))


def duplicate_key_violations(spark, data_dir):
    extra = {"item_dimension": (_items(spark, data_dir), ["item_id"]),
             "store_dimension": (_stores(spark, data_dir), ["store_id"])}
    return _quality.duplicate_key_violations(_marts_with(spark, data_dir), extra)


def orphan_child_rows(spark, data_dir):
    return _quality.orphan_child_rows(_marts_with(spark, data_dir))


def lifecycle_order_violations(spark, data_dir):
    return _quality.lifecycle_order_violations(_marts(spark, data_dir).order_lifecycle_snapshot())


# ------------------------------------------------------------ operations


def _runs(spark, data_dir):
    apply_conf(spark)
    return read_table(spark, data_dir, "asset_runs")


def overdue_partitions(spark, data_dir):
    runs = _runs(spark, data_dir)
    return _ops.overdue_partitions(spark, runs, _ops.default_as_of(runs))


def partition_completeness(spark, data_dir):
    runs = _runs(spark, data_dir)
    as_of = _ops.default_as_of(runs)
    end = as_of.date() - dt.timedelta(days=1)
    return _ops.partition_completeness(spark, runs, as_of, end - dt.timedelta(days=29), end)


def operational_health(spark, data_dir):
    """Health of the last 7 days and of each of the four weeks before, as of the report time."""
    runs = _runs(spark, data_dir)
    as_of = _ops.default_as_of(runs)
    end = as_of.date() - dt.timedelta(days=1)
    ranges = [(end - dt.timedelta(days=7 * k + 6), end - dt.timedelta(days=7 * k)) for k in range(5)]
    ranges.append((end, end))
    return _ops.operational_health(spark, runs, as_of, ranges)


def partition_run_facts(spark, data_dir):
    return _ops.run_facts(_runs(spark, data_dir))


def recovery_decisions(spark, data_dir):
    runs = _runs(spark, data_dir)
    return _ops.recovery_decisions(spark, runs, _ops.default_as_of(runs))


def failure_classification(spark, data_dir):
    return _ops.failure_classification(_runs(spark, data_dir))


# ------------------------------------------------------------ audit log


def _records(spark, data_dir):
    apply_conf(spark)
    return read_table(spark, data_dir, "audit_records")


def audit_log_latest(spark, data_dir):
    return _audit.audit_log_latest(_records(spark, data_dir), limit=50, event_type="RUNTIME")


def stage_latency_percentiles(spark, data_dir):
    return _audit.stage_latency_percentiles(_records(spark, data_dir))


def approx_stage_latency_percentiles(spark, data_dir):
    return _audit.approx_stage_latency_percentiles(_records(spark, data_dir))


def weekly_latency_percentiles(spark, data_dir):
    """Percentiles of every stage and week, from sketches that are stored per day."""
    path = new_run_dir(spark, "latency_sketches")
    _rollups.daily_latency_sketches(_records(spark, data_dir)).write.parquet(path)
    return _rollups.latency_by_period(spark.read.parquet(path))


def latency_decomposition(spark, data_dir):
    return _audit.latency_decomposition(_records(spark, data_dir))


def usage_cost(spark, data_dir):
    return _audit.usage_cost(_records(spark, data_dir), read_table(spark, data_dir, "model_prices"))


def run_usage_summary(spark, data_dir):
    return _audit.run_usage_summary(_records(spark, data_dir))


def request_rate_windows(spark, data_dir):
    return _audit.request_rate_windows(_records(spark, data_dir))


def eval_pass_rates(spark, data_dir):
    apply_conf(spark)
    return _audit.eval_pass_rates(read_table(spark, data_dir, "eval_results"))


# ------------------------------------------------------------ comparisons and anomalies


def _latest_week(spark, data_dir):
    end = latest_order_day(spark, data_dir)
    return end - dt.timedelta(days=6), end


def period_over_period(spark, data_dir):
    start, end = _latest_week(spark, data_dir)
    return _compare.period_over_period(semantic_model(spark, data_dir), start, end)


def year_over_year(spark, data_dir):
    start, end = _latest_week(spark, data_dir)
    return _compare.year_over_year(semantic_model(spark, data_dir), start, end)


def breakdown_comparison(spark, data_dir):
    start, end = _latest_week(spark, data_dir)
    return _compare.breakdown_comparison(semantic_model(spark, data_dir), "gross_sales", "store_region", start, end)


def top_movers(spark, data_dir):
    start, end = _latest_week(spark, data_dir)
    b = _compare.breakdown_comparison(semantic_model(spark, data_dir), "gross_sales", "item_brand", start, end)
    return _compare.top_movers(b)


def decline_analysis(spark, data_dir):
    start, end = _latest_week(spark, data_dir)
    return _compare.decline_analysis(semantic_model(spark, data_dir), start, end)


def anomaly_check(spark, data_dir):
    start, end = _latest_week(spark, data_dir)
    return _compare.anomaly_check(semantic_model(spark, data_dir, "orders", "order_items"), start, end)


def anomaly_scan_daily(spark, data_dir):
    return _compare.anomaly_scan_daily(semantic_model(spark, data_dir))


def anomaly_cause_gate(spark, data_dir):
    model = semantic_model(spark, data_dir)
    scan = _compare.anomaly_scan_daily(model)
    runs = _runs(spark, data_dir)
    health = _ops.daily_health(spark, runs, _ops.default_as_of(runs), scan.select("metric_day"))
    return _compare.anomaly_cause_gate(scan, health)


def driver_attribution(spark, data_dir):
    """Latest week against the week before, by store region, brand and category."""
    start, end = _latest_week(spark, data_dir)
    ref = _compare.previous_period(start, end)
    return _compare.driver_attribution(semantic_model(spark, data_dir), (start, end), ref)


# ------------------------------------------------------------ serving


def _activity_days(model):
    """Every UTC day from the first to the latest order or refund."""
    times = model.marts.orders().select(F.to_date("order_time").alias("day")).union(
        model.marts.refunds().select(F.to_date("refund_time")))
    lo, hi = times.agg(F.min("day"), F.max("day")).first()
    return [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)] if lo else []


def _published(spark, data_dir):
    """Publish every ready day of a data folder in one job and return the executive table."""
    model = semantic_model(spark, data_dir)
    path = new_run_dir(spark, "bi_daily_executive")
    if days := _activity_days(model):
        _serving.publish_executive(model, _runs(spark, data_dir), path, days)
    return _serving.executive_table(spark, path)


def daily_executive_export(spark, data_dir):
    """Publish the latest day with activity whose upstream partitions are ready."""
    model, runs = semantic_model(spark, data_dir), _runs(spark, data_dir)
    days = _activity_days(model)
    ready = [r[0] for r in _serving.ready_dates(runs, days).collect()]
    return _serving.daily_executive_export(
        model, runs, new_run_dir(spark, "bi_daily_executive"), max(ready or days, default=dt.date.min))


def executive_day_read(spark, data_dir):
    """All regions of the latest published day."""
    table = _published(spark, data_dir)
    return _serving.executive_day_read(table, table.agg(F.max("business_date")).first()[0])


def executive_trend_read(spark, data_dir):
    """The trend of the region with the greatest gross sales, over all published days."""
    table = _published(spark, data_dir)
    top = table.groupBy("store_region").agg(F.sum("gross_sales").alias("g"))
    start, end = table.agg(F.min("business_date"), F.max("business_date")).first()
    region = top.orderBy(F.desc("g"), "store_region").first()
    return _serving.executive_trend_read(table, region[0] if region else "", start or dt.date.min, end or dt.date.min)


# ------------------------------------------------------------ behaviour stream


def table_stream(spark, data_dir, name, schema, max_files_per_trigger=None):
    """A table file of a data folder read as a file stream (test stand-in for the message broker)."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(data_dir)


def _behavior_run(spark, data_dir):
    apply_conf(spark)
    run = new_run_dir(spark, "behavior")
    stream = table_stream(spark, data_dir, "behavior_raw", _behavior.RAW_SCHEMA)
    return _behavior.run_behavior_stream(spark, stream, f"{run}/sinks", f"{run}/checkpoint")


def _stored_events(spark, data_dir):
    """The canonical events as a table of their own, for reports that read them several times."""
    path = new_run_dir(spark, "canonical_events")
    _behavior_run(spark, data_dir).canonical_events().drop("raw_json", "properties_json").write.parquet(path)
    return spark.read.parquet(path)


def behavior_raw_archive(spark, data_dir):
    return _behavior_run(spark, data_dir).raw_archive()


def behavior_events_valid(spark, data_dir):
    return _behavior_run(spark, data_dir).valid()


def behavior_events_invalid(spark, data_dir):
    return _behavior_run(spark, data_dir).invalid()


def behavior_event_dedup(spark, data_dir):
    return _behavior_run(spark, data_dir).canonical_events()


def item_view_windows(spark, data_dir):
    return _behavior_run(spark, data_dir).view_windows()


def too_late_views(spark, data_dir):
    return _behavior_run(spark, data_dir).too_late()


def view_count_reconciliation(spark, data_dir):
    sinks = _behavior_run(spark, data_dir)
    return _behavior.view_count_reconciliation(sinks.canonical_events(), sinks.view_windows())


def behavior_events_staged(spark, data_dir):
    return _behavior.stage_events(_behavior_run(spark, data_dir).canonical_events())


def session_funnel_daily(spark, data_dir):
    """How many sessions a day went from a product view to the cart, the checkout and the purchase."""
    return _interest.session_funnel_daily(_stored_events(spark, data_dir))


def view_to_purchase_conversion(spark, data_dir):
    """By day of the view, how many product views led to a purchase of the same shopper within a week."""
    return _conversion.view_to_purchase(_stored_events(spark, data_dir))


def item_interest_and_sales(spark, data_dir):
    """Views and cart additions of every item and day beside its orders."""
    return _interest.item_interest_and_sales(
        _stored_events(spark, data_dir), _marts(spark, data_dir).order_items(), _items(spark, data_dir))


def stream_restart_recovery(spark, data_dir):
    """View windows of a stream that was stopped twice and went on from its checkpoint."""
    return _restart.restarted_view_windows(spark, read_table(spark, data_dir, "behavior_raw"))


def changelog_stream_upsert(spark, data_dir):
    """Both changelogs streamed into current tables; returns the item table."""
    apply_conf(spark)
    run = new_run_dir(spark, "changelog")
    items = table_stream(spark, data_dir, "item_changes", _changelog_stream.ITEM_SCHEMA + _changelog_stream.CHANGE_TAIL)
    stores = table_stream(spark, data_dir, "store_changes",
                          _changelog_stream.STORE_SCHEMA + _changelog_stream.CHANGE_TAIL)
    item_sink, _ = _changelog_stream.run_changelog_streams(spark, items, stores, run)
    return item_sink.current()


# ------------------------------------------------------------ knowledge and retrieval


def doc_chunking(spark, data_dir):
    apply_conf(spark)
    chunks, rejected = _knowledge.chunk_documents(read_table(spark, data_dir, "knowledge_docs"))
    run = new_run_dir(spark, "doc_chunking")
    rejected.write.parquet(f"{run}/rejected")
    return chunks


def _vector_index(spark, data_dir):
    """Build the vector index by loading the points twice (idempotent upsert) and return it."""
    apply_conf(spark)
    points = read_table(spark, data_dir, "doc_vectors")
    run = new_run_dir(spark, "vector_index")
    refused = _knowledge.upsert_vectors(f"{run}/index", points)
    _knowledge.upsert_vectors(f"{run}/index", points)
    refused.write.parquet(f"{run}/refused")
    return _knowledge.vector_index(spark, f"{run}/index")


def vector_index_upsert(spark, data_dir):
    return _vector_index(spark, data_dir).select(*_knowledge.INDEX_COLUMNS)


def _retrieval(spark, data_dir):
    index = _vector_index(spark, data_dir)
    cases = read_table(spark, data_dir, "retrieval_cases")
    return cases, _knowledge.dense_retrieval(cases, index)


def dense_retrieval(spark, data_dir):
    return _retrieval(spark, data_dir)[1]


def retrieval_quality(spark, data_dir):
    cases, results = _retrieval(spark, data_dir)
    return _knowledge.retrieval_quality(cases, results)


def context_budget(spark, data_dir):
    return _knowledge.context_budget(_retrieval(spark, data_dir)[1])


def dimension_value_resolution(spark, data_dir):
    apply_conf(spark)
    values = _resolution.governed_values(_stores(spark, data_dir), _items(spark, data_dir))
    return _resolution.resolve_terms(read_table(spark, data_dir, "lookup_terms"), values)


# ------------------------------------------------------------ catalogue audits, layout, reconciliation


def version_ledger_audit(spark, data_dir):
    """Knowledge-document ledger checked for version rules and drift against the vector index."""
    apply_conf(spark)
    return _ledger.version_ledger_audit(read_table(spark, data_dir, "knowledge_docs"),
                                        read_table(spark, data_dir, "doc_vectors"))


def table_layout_report(spark, data_dir):
    """Write the nine marts in their day-partitioned layout and report files, rows and pruning."""
    m = _marts_with(spark, data_dir)
    run = new_run_dir(spark, "layout")
    paths = {}
    for name, (time_col, key) in _layout.MART_LAYOUT.items():
        paths[name] = f"{run}/{name}"
        _layout.write_mart(m.mart(name), paths[name], time_col, key)
    return _layout.layout_report(spark, paths)


def result_set_diff(spark, data_dir):
    """Reconcile daily gross sales and units of the region report with the daily sales report (0 rows = equal)."""
    model = semantic_model(spark, data_dir)
    by_region = sales.sales_by_region(model).groupBy("metric_day").agg(
        F.sum("gross_sales").alias("gross_sales"), F.sum("units_ordered").alias("units_ordered"))
    daily = sales.daily_sales_metrics(model).where(F.col("gross_sales").isNotNull()).select(
        "metric_day", "gross_sales", "units_ordered")
    return _quality.result_set_diff(daily, by_region, ["metric_day"], ["gross_sales", "units_ordered"],
                                   day_keys=("metric_day",))


# ------------------------------------------------------------ incremental refresh


def incremental_mart_refresh(spark, data_dir):
    """The order-items mart after the daily runs of all source days."""
    return _refresh.refreshed_order_items(_raw(spark, data_dir), new_run_dir(spark, "incremental_order_items"))


def daily_commerce_refresh(spark, data_dir):
    """Row counts of the nine marts after the daily job has run for all source days."""
    lines = _raw(spark, data_dir).select("extracted_at", "batch_id", "source_file", "payload")
    job = DailyCommerceJob(spark, new_run_dir(spark, "daily_commerce"), buckets_for(lines))
    job.run_days(lines, _stores(spark, data_dir), _items(spark, data_dir), other_runs=_runs(spark, data_dir))
    return job.row_counts()


def claim_source_arbitration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source that may back each claim, or why none may."""
    return _knowledge.claim_source_arbitration(read_table(spark, data_dir, "claim_candidates"), read_table(spark, data_dir, "claim_authority"))


def plateau_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest commit delay of each calibration whose throughput is close to the best."""
    return _audit.plateau_selection(read_table(spark, data_dir, "calibration_runs"), by=("calibration_id",))
