"""Semantic metric layer: a metric registry compiled straight to DataFrames.

A *simple* metric is one aggregation of a mart column over a time column of
that mart. *Ratio* and *derived* metrics combine simple metrics after their
own aggregation (never a ratio of per-row values). Dimensions are reached
only along foreign keys of the fact: line -> item (item master) and line ->
order -> store (store master). A dimension that would fan out the fact
(an order-grain metric grouped by an item attribute) is refused when the
query is compiled, before any Spark job runs.

Every metric of a query is aggregated on its own (partial aggregation,
shuffle on the group keys only) and the results are full-outer joined on
the group keys, so metrics of different facts and time columns mix safely.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import safe_div, utc_day
from orderlake.plans.marts import CommerceMarts


class MetricQueryError(ValueError):
    """A metric query that the registry refuses (unknown name, fan-out, bad range)."""


@dataclass(frozen=True)
class Simple:
    name: str
    model: str  # mart name
    agg: str  # sum | count | count_distinct | average
    column: str | None
    time: str
    fill_zero: bool = False
    order_grain: bool = False  # True: one row per order or coarser, item dimensions fan out

    @property
    def additive(self) -> bool:
        return self.agg == "sum"


@dataclass(frozen=True)
class Ratio:
    name: str
    numerator: str
    denominator: str
    additive: bool = False


@dataclass(frozen=True)
class Derived:
    name: str
    plus: str
    minus: str

    @property
    def additive(self) -> bool:
        return REGISTRY[self.plus].additive and REGISTRY[self.minus].additive


@dataclass(frozen=True)
class Conversion:
    name: str
    milestone: str
    window_seconds: int
    additive: bool = False


_SIMPLE = [
    Simple("order_count", "orders", "count_distinct", "order_id", "order_time", order_grain=True),
    Simple("lifecycle_order_count", "order_lifecycle_snapshot", "count_distinct", "order_id", "order_time", order_grain=True),
    Simple("paid_order_count", "order_lifecycle_snapshot", "sum", "paid_flag", "first_paid_at", order_grain=True),
    Simple("fulfillment_started_order_count", "order_lifecycle_snapshot", "sum", "fulfillment_started_flag",
           "first_fulfillment_at", order_grain=True),
    Simple("in_transit_order_count", "order_lifecycle_snapshot", "sum", "shipped_flag", "first_in_transit_at",
           order_grain=True),
    Simple("delivered_order_count", "order_lifecycle_snapshot", "sum", "delivered_flag", "first_delivered_at",
           order_grain=True),
    Simple("gross_sales", "order_items", "sum", "gross_sales_amount", "order_time"),
    Simple("discount_amount", "order_items", "sum", "discount_amount", "order_time"),
    Simple("sales_before_reversal", "order_items", "sum", "sales_before_reversal_amount", "order_time", fill_zero=True),
    Simple("units_ordered", "order_items", "sum", "ordered_quantity", "order_time"),
    Simple("orders_with_item", "order_items", "count_distinct", "order_id", "order_time"),
    Simple("payment_transaction_count", "payment_transactions", "count_distinct", "payment_transaction_id",
           "transaction_created_at", order_grain=True),
    Simple("authorized_payment_amount", "payment_transactions", "sum", "authorized_amount", "transaction_processed_at",
           order_grain=True),
    Simple("collected_payment_amount", "payment_transactions", "sum", "collected_amount", "transaction_processed_at",
           order_grain=True),
    Simple("successful_payment_refund_amount", "payment_transactions", "sum", "successful_refund_amount",
           "transaction_processed_at", order_grain=True),
    Simple("collected_payment_by_order_cohort", "payment_transactions", "sum", "collected_amount", "order_time",
           order_grain=True),
    Simple("refund_count", "refunds", "count_distinct", "refund_id", "refund_time", order_grain=True),
    Simple("refund_processed_amount", "refunds", "sum", "total_refunded_amount", "refund_time", order_grain=True),
    Simple("sales_reversal_amount", "refund_items", "sum", "sales_reversal_amount", "refund_time", fill_zero=True),
    Simple("units_refunded", "refund_items", "sum", "refund_quantity", "refund_time"),
    Simple("sales_reversal_by_order_cohort", "refund_items", "sum", "sales_reversal_amount", "order_time",
           fill_zero=True),
    Simple("shipment_count", "fulfillments", "sum", "shipped_flag", "in_transit_at", order_grain=True),
    Simple("delivery_count", "fulfillments", "sum", "delivered_flag", "delivered_at", order_grain=True),
    Simple("average_time_to_ship_minutes", "fulfillments", "average", "time_to_ship_minutes", "order_time",
           order_grain=True),
    Simple("average_delivery_duration_minutes", "fulfillments", "average", "delivery_duration_minutes",
           "in_transit_at", order_grain=True),
    Simple("units_shipped", "fulfillment_items", "sum", "shipped_quantity", "in_transit_at"),
    Simple("units_delivered", "fulfillment_items", "sum", "delivered_quantity", "delivered_at"),
    Simple("fulfillment_event_count", "fulfillment_events", "count", None, "event_time", order_grain=True),
]

REGISTRY: dict[str, object] = {m.name: m for m in _SIMPLE}
REGISTRY.update({
    "average_order_value": Ratio("average_order_value", "sales_before_reversal", "order_count"),
    "activity_net_sales": Derived("activity_net_sales", "sales_before_reversal", "sales_reversal_amount"),
    "order_cohort_net_sales": Derived("order_cohort_net_sales", "sales_before_reversal",
                                      "sales_reversal_by_order_cohort"),
    "order_to_paid_24h_conversion_rate": Conversion("order_to_paid_24h_conversion_rate", "first_paid_at", 86400),
    "order_to_fulfillment_3d_conversion_rate": Conversion("order_to_fulfillment_3d_conversion_rate",
                                                          "first_fulfillment_at", 3 * 86400),
    "order_to_delivered_7d_conversion_rate": Conversion("order_to_delivered_7d_conversion_rate",
                                                        "first_delivered_at", 7 * 86400),
})

#: Group-by dimensions: name -> (master, column of the master, join key on the fact).
DIMENSIONS = {
    "store_region": ("store", "region"),
    "store_state": ("store", "state"),
    "store_country": ("store", "country"),
    "store_name": ("store", "store_name"),
    "item_category": ("item", "category"),
    "item_subcategory": ("item", "subcategory"),
    "item_brand": ("item", "brand"),
}

#: Facts that carry the item key (line grain); others are order grain or coarser.
_ITEM_FACTS = {"order_items", "refund_items", "fulfillment_items"}
#: Facts without store_id of their own reach the store through their order.
_STORE_VIA_ORDER = {"payment_transactions", "refunds", "refund_items"}

TIME_GRAINS = {"day", "week", "month"}
MAX_LIMIT = 50


def additive(metric: str) -> bool:
    return bool(REGISTRY[metric].additive)


def simple_inputs(metric: str) -> list[Simple]:
    m = REGISTRY.get(metric)
    if m is None:
        raise MetricQueryError(f"unknown metric {metric!r}")
    if isinstance(m, Simple):
        return [m]
    if isinstance(m, Ratio):
        return simple_inputs(m.numerator) + simple_inputs(m.denominator)
    if isinstance(m, Derived):
        return simple_inputs(m.plus) + simple_inputs(m.minus)
    raise MetricQueryError(f"metric {metric!r} is computed over the lifecycle snapshot only")


def period(time: Column, grain: str) -> Column:
    if grain == "day":
        return utc_day(time)
    if grain == "week":
        return F.to_date(F.date_trunc("week", time))
    if grain == "month":
        return F.to_date(F.date_trunc("month", time))
    raise MetricQueryError(f"unknown time grain {grain!r}")


@dataclass
class MetricQuery:
    """A semantic query: metrics, time grain, group-by dimensions, filters, range.

    ``start``/``end`` are inclusive UTC days; the scan uses the half-open
    range ``[start, end + 1 day)`` so sub-second times are never lost.
    """

    metrics: list[str]
    grain: str | None = "day"
    group_by: list[str] = field(default_factory=list)
    filters: dict[str, str] = field(default_factory=dict)
    start: dt.date | None = None
    end: dt.date | None = None
    limit: int | None = None
    """Optional row limit (1..50): a result with more rows is an error, not a truncation."""

    def validate(self) -> None:
        for name in self.metrics:
            simple_inputs(name)
        if self.grain is not None and self.grain not in TIME_GRAINS:
            raise MetricQueryError(f"unknown time grain {self.grain!r}")
        for d in list(self.group_by) + list(self.filters):
            if d not in DIMENSIONS:
                raise MetricQueryError(f"unknown dimension {d!r}")
        item_dims = [d for d in list(self.group_by) + list(self.filters) if DIMENSIONS[d][0] == "item"]
        if item_dims:
            for name in self.metrics:
                for s in simple_inputs(name):
                    if s.model not in _ITEM_FACTS:
                        raise MetricQueryError(
                            f"metric {name!r} is order grain; grouping or filtering by {item_dims} would fan out")
        if (self.start is None) != (self.end is None):
            raise MetricQueryError("give both start and end or neither")
        if self.start is not None and self.end < self.start:
            raise MetricQueryError("end is before start")
        if self.limit is not None and not 1 <= self.limit <= MAX_LIMIT:
            raise MetricQueryError(f"limit must be within 1..{MAX_LIMIT}")


class SemanticModel:
    """Marts plus current masters, with dimension joins along foreign keys."""

    def __init__(self, marts: CommerceMarts, stores: DataFrame | None = None, items: DataFrame | None = None):
        self.marts = marts
        self.stores = stores
        self.items = items

    def fact(self, model: str, dims: list[str]) -> DataFrame:
        df = self.marts.mart(model)
        need_store = any(DIMENSIONS[d][0] == "store" for d in dims)
        need_item = any(DIMENSIONS[d][0] == "item" for d in dims)
        if need_store and model in _STORE_VIA_ORDER:
            df = df.join(self.marts.orders().select("order_id", "store_id"), "order_id", "left")
        if need_store:
            cols = sorted({DIMENSIONS[d][1] for d in dims if DIMENSIONS[d][0] == "store"})
            s = self.stores.select(F.col("store_id").alias("_store_key"),
                                   *[F.col(c).alias(f"store__{c}") for c in cols])
            df = df.join(s, df["store_id"] == s["_store_key"], "left").drop("_store_key")
        if need_item:
            cols = sorted({DIMENSIONS[d][1] for d in dims if DIMENSIONS[d][0] == "item"})
            i = self.items.select(F.col("item_id").alias("_item_key"),
                                  *[F.col(c).alias(f"item__{c}") for c in cols])
            df = df.join(i, df["item_id"] == i["_item_key"], "left").drop("_item_key")
        for d in dims:
            master, c = DIMENSIONS[d]
            df = df.withColumn(d, F.col(f"{master}__{c}"))
        return df


def _agg(s: Simple) -> Column:
    if s.agg == "sum":
        out = F.sum(s.column)
        return out
    if s.agg == "count":
        return F.count(F.lit(1))
    if s.agg == "count_distinct":
        return F.count_distinct(s.column)
    if s.agg == "average":
        return F.avg(s.column)
    raise MetricQueryError(s.agg)


def simple_frame(model: SemanticModel, s: Simple | list[Simple], q: MetricQuery) -> DataFrame:
    """Simple metrics of one fact and time column aggregated together by the query's period and dimensions."""
    group = s if isinstance(s, list) else [s]
    s = group[0]
    dims = list(q.group_by) + [d for d in q.filters if d not in q.group_by]
    df = model.fact(s.model, dims)
    t = F.col(s.time)
    df = df.where(t.isNotNull())
    if q.start is not None:
        lo = F.lit(q.start).cast("timestamp")
        hi = F.lit(q.end + dt.timedelta(days=1)).cast("timestamp")
        df = df.where((t >= lo) & (t < hi))
    for d, v in q.filters.items():
        df = df.where(F.col(d) == F.lit(v))
    keys = ([period(t, q.grain).alias("period")] if q.grain else []) + [F.col(d) for d in q.group_by]
    if not keys:
        keys = [F.lit(1).alias("_all")]
    return df.groupBy(*keys).agg(*[_agg(m).alias(m.name) for m in group])


def _decimal(name: str, c: Column) -> Column:
    s = REGISTRY.get(name)
    if isinstance(s, Simple) and s.agg == "sum" and s.column and "amount" in s.column:
        return c.cast("decimal(18,2)")
    return c


def metric_frame(model: SemanticModel, q: MetricQuery) -> DataFrame:
    """Compile and run a metric query: one row per (period, group-by values)."""
    q.validate()
    keys = (["period"] if q.grain else []) + list(q.group_by)
    join_keys = keys or ["_all"]
    needed: dict[str, Simple] = {}
    for name in q.metrics:
        for s in simple_inputs(name):
            needed[s.name] = s
    by_fact: dict[tuple[str, str], list[Simple]] = {}
    for s in needed.values():
        by_fact.setdefault((s.model, s.time), []).append(s)
    frames = [simple_frame(model, group, q) for group in by_fact.values()]
    out = frames[0]
    for f in frames[1:]:
        out = _full_join_null_safe(out, f, join_keys)
    cols = [F.col(k) for k in keys]
    for name in q.metrics:
        cols.append(_decimal(name, metric_value(name)).alias(name))
    result = out.select(*cols)
    if q.limit is not None:
        # probe one row past the limit: more rows than allowed is refused, never silently cut
        if result.limit(q.limit + 1).count() > q.limit:
            raise MetricQueryError(f"result has more than {q.limit} rows")
        result = result.orderBy(*keys) if keys else result
    return result


def _full_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on group keys where NULL equals NULL (a NULL dimension value is one group)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    j = left.join(right, cond, "full")
    merged = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    rest = [left[c] for c in left.columns if c not in keys] + [right[c] for c in right.columns if c not in keys]
    return j.select(*merged, *rest)


def metric_value(name: str) -> Column:
    """Value of a metric from the columns of its simple inputs."""
    m = REGISTRY[name]
    if isinstance(m, Simple):
        c = F.col(m.name)
        return F.coalesce(c, F.lit(0)) if m.fill_zero else c
    if isinstance(m, Ratio):
        return safe_div(metric_value(m.numerator), metric_value(m.denominator))
    if isinstance(m, Derived):
        return metric_value(m.plus) - metric_value(m.minus)
    raise MetricQueryError(name)


def time_spine_daily(spark, start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2030, 12, 31)) -> DataFrame:
    """The daily time spine: one row per calendar day of ``[start, end]``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(
        "date_day"))


def day_spine(*frames_and_cols: tuple[DataFrame, str]) -> DataFrame:
    """Every UTC day from the earliest to the latest day found in the given (frame, time column) pairs."""
    bounds = None
    for df, c in frames_and_cols:
        b = df.select(utc_day(c).alias("d")).where(F.col("d").isNotNull())
        bounds = b if bounds is None else bounds.unionByName(b)
    mm = bounds.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return mm.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("metric_day"))
