"""Metric reports over the marts: daily sales, payments, refunds, shipping,
lifecycle milestones and conversions, region/category cuts, governed scoped
queries and dimension value listings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import safe_div, utc_day
from orderlake.plans.metrics import (
    MetricQuery,
    MetricQueryError,
    SemanticModel,
    day_spine,
    metric_frame,
)

_M = "decimal(18,2)"
MAX_RANGE_DAYS = 366


def _on_spine(spine: DataFrame, frame: DataFrame) -> DataFrame:
    return spine.join(frame.withColumnRenamed("period", "metric_day"), "metric_day", "left")


def daily_sales_metrics(model: SemanticModel) -> DataFrame:
    """Daily sales metrics on a day spine spanning order and refund activity."""
    m = model.marts
    frame = metric_frame(model, MetricQuery([
        "gross_sales", "discount_amount", "sales_before_reversal", "units_ordered", "orders_with_item",
        "order_count", "sales_reversal_amount"]))
    spine = day_spine((m.order_items(), "order_time"), (m.refund_items(), "refund_time"))
    j = _on_spine(spine, frame)
    sbr = F.coalesce(F.col("sales_before_reversal"), F.lit(0)).cast(_M)
    rev = F.coalesce(F.col("sales_reversal_amount"), F.lit(0)).cast(_M)
    return j.select(
        "metric_day",
        F.col("gross_sales").cast(_M).alias("gross_sales"),
        F.col("discount_amount").cast(_M).alias("discount_amount"),
        sbr.alias("sales_before_reversal"),
        F.col("units_ordered").cast("bigint").alias("units_ordered"),
        F.col("orders_with_item").cast("bigint").alias("orders_with_item"),
        F.col("order_count").cast("bigint").alias("order_count"),
        rev.alias("sales_reversal_amount"),
        safe_div(sbr, F.col("order_count")).alias("average_order_value"),
        (sbr - rev).cast(_M).alias("activity_net_sales"),
    )


def sales_by_region(model: SemanticModel) -> DataFrame:
    f = metric_frame(model, MetricQuery(
        ["gross_sales", "sales_before_reversal", "units_ordered", "orders_with_item"], group_by=["store_region"]))
    return f.select(
        F.col("period").alias("metric_day"), "store_region",
        F.col("gross_sales").cast(_M).alias("gross_sales"),
        F.col("sales_before_reversal").cast(_M).alias("sales_before_reversal"),
        F.col("units_ordered").cast("bigint").alias("units_ordered"),
        F.col("orders_with_item").cast("bigint").alias("orders_with_item"),
    )


def sales_by_item_category(model: SemanticModel) -> DataFrame:
    f = metric_frame(model, MetricQuery(
        ["gross_sales", "discount_amount", "units_ordered"],
        group_by=["item_category", "item_subcategory", "item_brand"]))
    return f.select(
        F.col("period").alias("metric_day"), "item_category", "item_subcategory", "item_brand",
        F.col("gross_sales").cast(_M).alias("gross_sales"),
        F.col("discount_amount").cast(_M).alias("discount_amount"),
        F.col("units_ordered").cast("bigint").alias("units_ordered"),
    )


def sales_by_time_grain(model: SemanticModel) -> DataFrame:
    out = None
    for grain in ("week", "month"):
        f = metric_frame(model, MetricQuery(
            ["gross_sales", "sales_before_reversal", "order_count", "average_order_value"], grain=grain))
        f = f.where(F.col("order_count").isNotNull() & (F.col("order_count") > 0)).select(
            F.lit(grain).alias("grain"), F.col("period").alias("period_start"),
            F.col("gross_sales").cast(_M).alias("gross_sales"),
            F.col("sales_before_reversal").cast(_M).alias("sales_before_reversal"),
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("average_order_value").cast("double").alias("average_order_value"),
        )
        out = f if out is None else out.unionByName(f)
    return out


def payment_metrics_daily(model: SemanticModel) -> DataFrame:
    f = metric_frame(model, MetricQuery([
        "payment_transaction_count", "authorized_payment_amount", "collected_payment_amount",
        "successful_payment_refund_amount", "collected_payment_by_order_cohort"]))
    return f.select(
        F.col("period").alias("metric_day"),
        F.col("payment_transaction_count").cast("bigint").alias("payment_transaction_count"),
        *[F.col(c).cast(_M).alias(c) for c in [
            "authorized_payment_amount", "collected_payment_amount", "successful_payment_refund_amount",
            "collected_payment_by_order_cohort"]],
    )


def refund_metrics_daily(model: SemanticModel) -> DataFrame:
    m = model.marts
    f = metric_frame(model, MetricQuery([
        "refund_count", "refund_processed_amount", "sales_reversal_amount", "units_refunded",
        "sales_reversal_by_order_cohort"]))
    spine = day_spine((m.refund_items(), "refund_time"), (m.refund_items(), "order_time"),
                      (m.refunds(), "refund_time"))
    j = _on_spine(spine, f)
    return j.select(
        "metric_day",
        F.col("refund_count").cast("bigint").alias("refund_count"),
        F.col("refund_processed_amount").cast(_M).alias("refund_processed_amount"),
        F.coalesce(F.col("sales_reversal_amount"), F.lit(0)).cast(_M).alias("sales_reversal_amount"),
        F.col("units_refunded").cast("bigint").alias("units_refunded"),
        F.coalesce(F.col("sales_reversal_by_order_cohort"), F.lit(0)).cast(_M).alias("sales_reversal_by_order_cohort"),
    )


def order_cohort_net_sales(model: SemanticModel) -> DataFrame:
    m = model.marts
    f = metric_frame(model, MetricQuery(["sales_before_reversal", "sales_reversal_by_order_cohort"]))
    spine = day_spine((m.order_items(), "order_time"), (m.refund_items(), "order_time"))
    j = _on_spine(spine, f)
    sbr = F.coalesce(F.col("sales_before_reversal"), F.lit(0)).cast(_M)
    rev = F.coalesce(F.col("sales_reversal_by_order_cohort"), F.lit(0)).cast(_M)
    return j.select("metric_day", sbr.alias("sales_before_reversal"), rev.alias("sales_reversal_by_order_cohort"),
                    (sbr - rev).cast(_M).alias("order_cohort_net_sales"))


def _long(frame: DataFrame, metrics: list[str], value_type: str) -> DataFrame:
    pairs = ", ".join(f"'{m}', cast(`{m}` as {value_type})" for m in metrics)
    return frame.select(
        F.col("period").alias("metric_day"),
        F.expr(f"stack({len(metrics)}, {pairs}) as (metric_name, value)"),
    ).where(F.col("value").isNotNull() & F.col("metric_day").isNotNull()).select("metric_name", "metric_day", "value")


FULFILLMENT_METRICS = [
    "shipment_count", "delivery_count", "average_time_to_ship_minutes", "average_delivery_duration_minutes",
    "units_shipped", "units_delivered", "fulfillment_event_count",
]


def fulfillment_metrics_daily(model: SemanticModel) -> DataFrame:
    return _long(metric_frame(model, MetricQuery(FULFILLMENT_METRICS)), FULFILLMENT_METRICS, "double")


MILESTONE_METRICS = [
    "lifecycle_order_count", "paid_order_count", "fulfillment_started_order_count", "in_transit_order_count",
    "delivered_order_count",
]


def lifecycle_milestone_counts(model: SemanticModel) -> DataFrame:
    f = _long(metric_frame(model, MetricQuery(MILESTONE_METRICS)), MILESTONE_METRICS, "bigint")
    return f.where(F.col("value") > 0)


#: Conversion windows after the order: (output column, milestone column, window seconds).
CONVERSIONS = [
    ("paid_24h", "order_to_paid_24h_rate", "first_paid_at", 24 * 3600),
    ("fulfilled_3d", "order_to_fulfillment_3d_rate", "first_fulfillment_at", 3 * 86400),
    ("delivered_7d", "order_to_delivered_7d_rate", "first_delivered_at", 7 * 86400),
]


def lifecycle_conversion_rates(model: SemanticModel) -> DataFrame:
    """Share of each order day's orders reaching a milestone within a half-open window after the order."""
    s = model.marts.order_lifecycle_snapshot().where(F.col("order_time").isNotNull())
    aggs = [F.count(F.lit(1)).alias("base_orders")]
    for out, _, milestone, secs in CONVERSIONS:
        m = F.col(milestone)
        ok = (m >= F.col("order_time")) & (m < F.col("order_time") + F.make_interval(secs=F.lit(secs)))
        aggs.append(F.count(F.when(ok, 1)).alias(out))
    g = s.groupBy(utc_day("order_time").alias("metric_day")).agg(*aggs)
    return g.select("metric_day", "base_orders", *[c[0] for c in CONVERSIONS],
                    *[safe_div(c[0], "base_orders").alias(c[1]) for c in CONVERSIONS])


#: Governed names of the conversion rates: metric -> (milestone column, window seconds).
CONVERSION_METRICS = {name.replace("_rate", "_conversion_rate"): (milestone, secs) for _, name, milestone, secs in CONVERSIONS}
GRAINS = ("day", "week", "month")


def conversion_metric_query(model: SemanticModel, metrics: Sequence[str] = tuple(CONVERSION_METRICS),
                            grains: Sequence[str] = GRAINS, store_region: str | None = None,
                            start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Conversion rates of orders by period and store region, for a region and a date range if given.

    Unknown metrics or grains and a range that ends before it starts are refused. Weeks start on Monday.
    Orders are counted once per day and region; weeks and months add up these counts.
    """
    if unknown := (set(metrics) - set(CONVERSION_METRICS)) | (set(grains) - set(GRAINS)):
        raise MetricQueryError(f"unknown metrics or grains: {sorted(unknown)}")
    if start is not None and end is not None and end < start:
        raise MetricQueryError("the date range ends before it starts")
    stores = model.stores.select("store_id", F.col("region").alias("store_region"))
    orders = model.marts.order_lifecycle_snapshot().withColumn("day", utc_day("order_time")).where("day is not null")
    if start is not None:
        orders = orders.where(F.col("day") >= F.lit(start))
    if end is not None:
        orders = orders.where(F.col("day") <= F.lit(end))
    orders = orders.join(stores, "store_id", "left")
    if store_region is not None:
        orders = orders.where(F.col("store_region") == F.lit(store_region))

    def converted(metric: str):
        milestone, secs = CONVERSION_METRICS[metric]
        limit = F.col("order_time") + F.make_interval(secs=F.lit(secs))
        return F.count(F.when((F.col(milestone) >= F.col("order_time")) & (F.col(milestone) < limit), 1)).alias(metric)

    daily = orders.groupBy("day", "store_region").agg(F.count(F.lit(1)).alias("orders"), *map(converted, metrics))
    periods = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("start") if g != "day"
                                           else F.col("day").alias("start")) for g in grains)))
    rates = F.explode(F.array(*(F.struct(F.lit(m).alias("metric_name"), F.col(m).alias("converted")) for m in metrics)))
    counted = daily.withColumn("period", periods).withColumn("rate", rates).groupBy(
        "rate.metric_name", "period.grain", F.col("period.start").alias("period_start"), "store_region").agg(
        F.sum("orders").alias("base_orders"), F.sum("rate.converted").alias("converted_orders"))
    return counted.withColumn("conversion_rate", safe_div("converted_orders", "base_orders"))


SCOPED_METRICS = {"gross_sales", "sales_before_reversal", "units_ordered", "discount_amount"}


def scoped_metric_query(model: SemanticModel, metric: str, scope_region: str, start: dt.date, end: dt.date,
                        item_category: str | None = None, filters: dict[str, str] | None = None) -> DataFrame:
    """One metric by day for one store-region scope with equality filters.

    Refused (``MetricQueryError``) for an unknown scope, a filter that
    contradicts the scope, more than two user filters or a range over 366 days.
    """
    if metric not in SCOPED_METRICS:
        raise MetricQueryError(f"metric {metric!r} is not governed for scoped queries")
    if start is None or end is None or end < start:
        raise MetricQueryError("explicit start and end dates with end >= start are required")
    if (end - start).days + 1 > MAX_RANGE_DAYS:
        raise MetricQueryError(f"range over {MAX_RANGE_DAYS} days")
    user = dict(filters or {})
    if item_category is not None:
        user["item_category"] = item_category
    if len(user) > 2:
        raise MetricQueryError("at most two filters")
    if "store_region" in user and user["store_region"] != scope_region:
        raise MetricQueryError("filter conflicts with the tenant scope")
    if model.stores.where(F.col("region") == F.lit(scope_region)).limit(1).count() == 0:
        raise MetricQueryError(f"unknown scope {scope_region!r}")
    user["store_region"] = scope_region
    f = metric_frame(model, MetricQuery([metric], filters=user, start=start, end=end))
    return f.where(F.col(metric).isNotNull()).select(
        F.col("period").alias("metric_day"), F.col(metric).cast(_M).alias("metric_value"))


def multi_metric_query(model: SemanticModel) -> DataFrame:
    f = metric_frame(model, MetricQuery(
        ["gross_sales", "collected_payment_amount", "refund_count"], group_by=["store_region"]))
    return f.select(
        F.col("period").alias("metric_day"), "store_region",
        F.col("gross_sales").cast(_M).alias("gross_sales"),
        F.col("collected_payment_amount").cast(_M).alias("collected_payment_amount"),
        F.col("refund_count").cast("bigint").alias("refund_count"),
    )


LISTABLE_DIMENSIONS = {"store_region", "store_state", "item_category", "item_brand"}


def dimension_value_listing(model: SemanticModel, dimension: str, limit: int = 25,
                            start: dt.date | None = None, end: dt.date | None = None,
                            metric: str = "gross_sales") -> DataFrame:
    """First ``limit`` distinct non-null values of a dimension on the metric's fact rows, ascending."""
    if dimension not in LISTABLE_DIMENSIONS:
        raise MetricQueryError(f"dimension {dimension!r} cannot be listed")
    if not 1 <= limit <= 50:
        raise MetricQueryError("limit must be within 1..50")
    q = MetricQuery([metric], group_by=[dimension], start=start, end=end)
    q.validate()
    from orderlake.plans.metrics import REGISTRY

    s = REGISTRY[metric]
    df = model.fact(s.model, [dimension])
    t = F.col(s.time)
    if start is not None:
        df = df.where((t >= F.lit(start).cast("timestamp")) & (t < F.lit(end + dt.timedelta(days=1)).cast("timestamp")))
    vals = df.select(F.col(dimension).alias("dimension_value")).where(F.col("dimension_value").isNotNull())
    return vals.distinct().orderBy("dimension_value").limit(limit)

