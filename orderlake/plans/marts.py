"""Current state and the nine commerce marts.

Current tables pick one version per key (see :mod:`orderlake.operators.current`)
and standardise text: status and kind columns upper-cased, titles trimmed.
Marts join current children to their current parents; every child is
aggregated to its parent grain before a join when the parent grain is the
output (lifecycle snapshot), so joins never fan out.

All functions take and return DataFrames; :func:`commerce_marts` wires the
whole family from raw observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import greatest_ts, minutes_between
from orderlake.operators.current import current_rows
from orderlake.plans.normalize import SPECS, version_table

#: Columns upper-cased (status and kind text) or trimmed (titles) in current tables.
UPPER_COLUMNS = {
    "orders": ["financial_status", "fulfillment_status"],
    "transactions": ["kind", "status"],
    "fulfillments": ["fulfillment_status", "display_status"],
    "fulfillment_events": ["event_status"],
}
TRIM_COLUMNS = {"order_items": ["item_title"]}


def standardize(current: DataFrame, table: str) -> DataFrame:
    for c in UPPER_COLUMNS.get(table, []):
        current = current.withColumn(c, F.upper(F.col(c)))
    for c in TRIM_COLUMNS.get(table, []):
        current = current.withColumn(c, F.trim(F.col(c)))
    return current


def current_from_versions(versions: DataFrame, table: str) -> DataFrame:
    """Current, standardised rows of one version table."""
    return standardize(current_rows(versions, SPECS[table].key), table)


class CurrentState:
    """Lazily built current tables of one set of raw observations.

    Each table is derived from the same observations; nothing is
    computed until an action runs, and each table's scan parses only the
    fields that table needs.
    """

    def __init__(self, raw: DataFrame | None = None, versions: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._versions = dict(versions or {})
        self._current: dict[str, DataFrame] = {}

    def versions(self, table: str) -> DataFrame:
        if table not in self._versions:
            self._versions[table] = version_table(self.raw, table)
        return self._versions[table]

    def current(self, table: str) -> DataFrame:
        if table not in self._current:
            self._current[table] = current_from_versions(self.versions(table), table)
        return self._current[table]


# ---------------------------------------------------------------- marts


def orders_mart(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "store_id",
        F.col("created_at").alias("order_time"),
        "processed_at",
        "cancelled_at",
        "closed_at",
        "financial_status",
        "fulfillment_status",
        "currency_code",
        "original_total_amount",
        "current_total_amount",
        F.col("last_source_updated_at").alias("source_updated_at"),
        F.col("extracted_at").alias("source_extracted_at"),
    )


def line_item_discounts(allocations: DataFrame) -> DataFrame:
    """Discount per (line item, currency) over current allocations; currencies never mix."""
    return allocations.groupBy("line_item_id", "currency_code").agg(
        F.max("order_id").alias("order_id"),
        F.sum("allocated_amount").cast("decimal(18,2)").alias("discount_amount"),
        F.count(F.lit(1)).alias("allocation_count"),
        F.max("last_source_updated_at").alias("source_updated_at"),
        F.max("extracted_at").alias("extracted_at"),
    )


def order_items_mart(lines: DataFrame, orders: DataFrame, discounts: DataFrame) -> DataFrame:
    o = orders.select(
        "order_id", "store_id", "order_time",
        F.col("source_updated_at").alias("o_clock"), F.col("source_extracted_at").alias("o_extracted"),
    )
    d = discounts.select(
        "line_item_id", "currency_code", F.col("discount_amount").alias("d_amount"),
        F.col("source_updated_at").alias("d_clock"), F.col("extracted_at").alias("d_extracted"),
    )
    j = lines.join(o, "order_id", "inner").join(d, ["line_item_id", "currency_code"], "left")
    discount = F.coalesce(F.col("d_amount"), F.lit(0).cast("decimal(18,2)"))
    return j.select(
        "line_item_id", "order_id", "store_id", "item_id", "variant_id", "sku", "item_title", "order_time",
        F.col("quantity").alias("ordered_quantity"),
        "current_quantity", "refundable_quantity", "unfulfilled_quantity", "original_unit_price",
        F.col("original_total_amount").alias("gross_sales_amount"),
        discount.alias("discount_amount"),
        (F.col("original_total_amount") - discount).cast("decimal(18,2)").alias("sales_before_reversal_amount"),
        "currency_code",
        greatest_ts("last_source_updated_at", "o_clock", "d_clock").alias("source_updated_at"),
        greatest_ts("extracted_at", "o_extracted", "d_extracted").alias("source_extracted_at"),
    )


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def payment_transactions_mart(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(
        "order_id", "order_time", F.col("source_updated_at").alias("o_clock"),
        F.col("source_extracted_at").alias("o_extracted"),
    )
    j = transactions.join(o, "order_id", "inner")
    # A NULL is_test is not "false": such rows yield 0 here.
    live = F.coalesce(F.col("is_test") == F.lit(False), F.lit(False))
    success = live & (F.col("status") == "SUCCESS")
    authorized = success & F.col("kind").isin("AUTHORIZATION", "EMV_AUTHORIZATION")
    collected = success & F.col("kind").isin("CAPTURE", "SALE")
    refunded = success & (F.col("kind") == "REFUND")
    failed = live & F.col("status").isin("FAILURE", "ERROR")
    return j.select(
        F.col("transaction_id").alias("payment_transaction_id"),
        "order_id", "parent_transaction_id",
        F.col("kind").alias("transaction_kind"),
        F.col("status").alias("transaction_status"),
        "gateway",
        F.col("created_at").alias("transaction_created_at"),
        F.col("processed_at").alias("transaction_processed_at"),
        "order_time",
        F.col("amount").alias("transaction_amount"),
        "currency_code", "is_test", "error_code",
        F.when(authorized, F.col("amount")).otherwise(_zero()).alias("authorized_amount"),
        F.when(collected, F.col("amount")).otherwise(_zero()).alias("collected_amount"),
        F.when(refunded, F.col("amount")).otherwise(_zero()).alias("successful_refund_amount"),
        F.when(collected, 1).otherwise(0).alias("successful_collection_flag"),
        F.when(failed, 1).otherwise(0).alias("failed_transaction_flag"),
        greatest_ts("last_source_updated_at", "o_clock").alias("source_updated_at"),
        greatest_ts("extracted_at", "o_extracted").alias("source_extracted_at"),
    )


def refunds_mart(refunds: DataFrame) -> DataFrame:
    return refunds.select(
        "refund_id", "order_id", "created_at",
        F.col("processed_at").alias("refund_time"),
        F.col("last_source_updated_at").alias("source_updated_at"),
        "total_refunded_amount", "currency_code",
        F.col("extracted_at").alias("source_extracted_at"),
    )


def refund_items_mart(refund_lines: DataFrame, refunds: DataFrame, order_items: DataFrame) -> DataFrame:
    r = refunds.select(
        "refund_id", "refund_time", F.col("source_updated_at").alias("r_clock"),
        F.col("source_extracted_at").alias("r_extracted"),
    )
    li = order_items.select(
        "line_item_id", "item_id", "order_time", F.col("source_updated_at").alias("l_clock"),
        F.col("source_extracted_at").alias("l_extracted"),
    )
    j = refund_lines.join(r, "refund_id", "inner").join(li, "line_item_id", "inner")
    return j.select(
        "refund_line_item_id", "refund_id", "order_id", "line_item_id", "item_id", "refund_time", "order_time",
        F.col("quantity").alias("refund_quantity"),
        "restocked", "restock_type",
        F.col("subtotal_amount").alias("sales_reversal_amount"),
        F.col("tax_amount").alias("refund_tax_amount"),
        (F.col("subtotal_amount") + F.col("tax_amount")).cast("decimal(18,2)").alias("refund_amount_including_tax"),
        "currency_code",
        greatest_ts("last_source_updated_at", "r_clock", "l_clock").alias("source_updated_at"),
        greatest_ts("extracted_at", "r_extracted", "l_extracted").alias("source_extracted_at"),
    )


def fulfillments_mart(fulfillments: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(
        "order_id", "store_id", "order_time", F.col("source_updated_at").alias("o_clock"),
        F.col("source_extracted_at").alias("o_extracted"),
    )
    j = fulfillments.join(o, "order_id", "inner")
    return j.select(
        "fulfillment_id", "order_id", "store_id", "fulfillment_name", "fulfillment_status", "display_status",
        "order_time", "fulfillment_created_at", "in_transit_at", "delivered_at", "estimated_delivery_at",
        "fulfillment_location_id", "fulfillment_location_name", "total_quantity", "requires_shipping",
        F.when(F.col("in_transit_at").isNotNull(), 1).otherwise(0).alias("shipped_flag"),
        F.when(F.col("delivered_at").isNotNull(), 1).otherwise(0).alias("delivered_flag"),
        F.when(F.col("in_transit_at") >= F.col("order_time"),
               minutes_between("order_time", "in_transit_at")).alias("time_to_ship_minutes"),
        F.when(F.col("delivered_at") >= F.col("in_transit_at"),
               minutes_between("in_transit_at", "delivered_at")).alias("delivery_duration_minutes"),
        greatest_ts("last_source_updated_at", "o_clock").alias("source_updated_at"),
        greatest_ts("extracted_at", "o_extracted").alias("source_extracted_at"),
    )


def fulfillment_items_mart(lines: DataFrame, fulfillments: DataFrame, order_items: DataFrame) -> DataFrame:
    f = fulfillments.select(
        "fulfillment_id", "store_id", "fulfillment_created_at", "in_transit_at", "delivered_at",
        "fulfillment_status", F.col("source_updated_at").alias("f_clock"),
        F.col("source_extracted_at").alias("f_extracted"),
    )
    li = order_items.select(
        "line_item_id", "item_id", F.col("source_updated_at").alias("l_clock"),
        F.col("source_extracted_at").alias("l_extracted"),
    )
    j = lines.join(f, "fulfillment_id", "inner").join(li, "line_item_id", "inner")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "fulfillment_line_item_id", "fulfillment_id", "order_id", "line_item_id", "item_id", "store_id",
        "fulfilled_quantity", "fulfillment_created_at", "in_transit_at", "delivered_at", "fulfillment_status",
        F.when(F.col("in_transit_at").isNotNull(), F.col("fulfilled_quantity")).otherwise(zero).alias("shipped_quantity"),
        F.when(F.col("delivered_at").isNotNull(), F.col("fulfilled_quantity")).otherwise(zero).alias("delivered_quantity"),
        greatest_ts("last_source_updated_at", "f_clock", "l_clock").alias("source_updated_at"),
        greatest_ts("extracted_at", "f_extracted", "l_extracted").alias("source_extracted_at"),
    )


def fulfillment_events_mart(events: DataFrame, fulfillments: DataFrame) -> DataFrame:
    f = fulfillments.select(
        "fulfillment_id", "store_id", F.col("source_updated_at").alias("f_clock"),
        F.col("source_extracted_at").alias("f_extracted"),
    )
    j = events.join(f, "fulfillment_id", "inner")
    return j.select(
        "fulfillment_event_id", "fulfillment_id", "order_id", "store_id", "event_status", "event_time",
        "event_created_at", "estimated_delivery_at", "city", "province", "country",
        greatest_ts("last_source_updated_at", "f_clock").alias("source_updated_at"),
        greatest_ts("extracted_at", "f_extracted").alias("source_extracted_at"),
    )


def order_lifecycle_snapshot(orders: DataFrame, transactions: DataFrame, refunds: DataFrame,
                             fulfillments: DataFrame, events: DataFrame) -> DataFrame:
    """Accumulating snapshot, one row per current order.

    Inputs are current (standardised) tables. Each child is aggregated to
    order grain first, then left-joined, so the join never fans out.
    """
    live = F.col("is_test").isNull() | (F.col("is_test") == F.lit(False))
    ok = live & (F.col("status") == "SUCCESS")
    at = F.coalesce("processed_at", "created_at")
    pay = transactions.groupBy("order_id").agg(
        F.min(F.when(ok & F.col("kind").isin("AUTHORIZATION", "EMV_AUTHORIZATION"), at)).alias("first_authorized_at"),
        F.min(F.when(ok & F.col("kind").isin("CAPTURE", "SALE"), at)).alias("first_paid_at"),
        F.count(F.when(ok & F.col("kind").isin("CAPTURE", "SALE"), 1)).alias("successful_collection_count"),
        F.max("last_source_updated_at").alias("p_clock"),
    )
    ref = refunds.groupBy("order_id").agg(
        F.min(F.coalesce("processed_at", "created_at")).alias("first_refund_at"),
        F.count(F.lit(1)).alias("refund_count"),
        F.max("last_source_updated_at").alias("r_clock"),
    )
    ful = fulfillments.groupBy("order_id").agg(
        F.min("fulfillment_created_at").alias("first_fulfillment_at"),
        F.min("in_transit_at").alias("f_in_transit"),
        F.min("delivered_at").alias("f_delivered"),
        F.max("delivered_at").alias("latest_delivered_at"),
        F.count(F.lit(1)).alias("fulfillment_count"),
        F.count("delivered_at").alias("delivered_fulfillment_count"),
        F.max("last_source_updated_at").alias("f_clock"),
    )
    ev = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_status") == "IN_TRANSIT", F.col("event_time"))).alias("e_in_transit"),
        F.min(F.when(F.col("event_status") == "DELIVERED", F.col("event_time"))).alias("e_delivered"),
        F.max("last_source_updated_at").alias("e_clock"),
    )
    o = orders.select(
        "order_id", "store_id", F.col("created_at").alias("order_time"), "cancelled_at", "closed_at",
        F.col("last_source_updated_at").alias("o_clock"),
    )
    j = o.join(pay, "order_id", "left").join(ref, "order_id", "left").join(ful, "order_id", "left").join(ev, "order_id", "left")
    j = j.withColumn("first_in_transit_at", F.least("f_in_transit", "e_in_transit")).withColumn(
        "first_delivered_at", F.least("f_delivered", "e_delivered"))

    def flag(c):
        return F.when(F.col(c).isNotNull(), 1).otherwise(0)

    def lead(c):
        return F.when(F.col(c) >= F.col("order_time"), minutes_between("order_time", c))

    zero = F.lit(0).cast("bigint")
    return j.select(
        "order_id", "store_id", "order_time", "first_authorized_at", "first_paid_at", "first_refund_at",
        "first_fulfillment_at", "first_in_transit_at", "first_delivered_at", "latest_delivered_at",
        "cancelled_at", "closed_at",
        F.coalesce("successful_collection_count", zero).alias("successful_collection_count"),
        F.coalesce("refund_count", zero).alias("refund_count"),
        F.coalesce("fulfillment_count", zero).alias("fulfillment_count"),
        F.coalesce("delivered_fulfillment_count", zero).alias("delivered_fulfillment_count"),
        flag("first_paid_at").alias("paid_flag"),
        flag("first_refund_at").alias("refunded_flag"),
        flag("first_fulfillment_at").alias("fulfillment_started_flag"),
        flag("first_in_transit_at").alias("shipped_flag"),
        flag("first_delivered_at").alias("delivered_flag"),
        flag("cancelled_at").alias("cancelled_flag"),
        flag("closed_at").alias("closed_flag"),
        lead("first_paid_at").alias("time_to_pay_minutes"),
        lead("first_in_transit_at").alias("time_to_ship_minutes"),
        lead("first_delivered_at").alias("time_to_first_delivery_minutes"),
        greatest_ts("o_clock", "p_clock", "r_clock", "f_clock", "e_clock").alias("source_updated_at"),
    )


MART_NAMES = [
    "orders", "order_items", "payment_transactions", "refunds", "refund_items",
    "fulfillments", "fulfillment_items", "fulfillment_events", "order_lifecycle_snapshot",
]


class CommerceMarts:
    """All marts of one current state, built lazily and shared between jobs."""

    def __init__(self, state: CurrentState):
        self.state = state
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def orders(self):
        return self._get("orders", lambda: orders_mart(self.state.current("orders")))

    def line_item_discounts(self):
        return self._get("line_item_discounts",
                         lambda: line_item_discounts(self.state.current("discount_allocations")))

    def order_items(self):
        return self._get("order_items", lambda: order_items_mart(
            self.state.current("order_items"), self.orders(), self.line_item_discounts()))

    def payment_transactions(self):
        return self._get("payment_transactions", lambda: payment_transactions_mart(
            self.state.current("transactions"), self.orders()))

    def refunds(self):
        return self._get("refunds", lambda: refunds_mart(self.state.current("refunds")))

    def refund_items(self):
        return self._get("refund_items", lambda: refund_items_mart(
            self.state.current("refund_items"), self.refunds(), self.order_items()))

    def fulfillments(self):
        return self._get("fulfillments", lambda: fulfillments_mart(
            self.state.current("fulfillments"), self.orders()))

    def fulfillment_items(self):
        return self._get("fulfillment_items", lambda: fulfillment_items_mart(
            self.state.current("fulfillment_items"), self.fulfillments(), self.order_items()))

    def fulfillment_events(self):
        return self._get("fulfillment_events", lambda: fulfillment_events_mart(
            self.state.current("fulfillment_events"), self.fulfillments()))

    def order_lifecycle_snapshot(self):
        s = self.state
        return self._get("order_lifecycle_snapshot", lambda: order_lifecycle_snapshot(
            s.current("orders"), s.current("transactions"), s.current("refunds"),
            s.current("fulfillments"), s.current("fulfillment_events")))

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)()


def commerce_marts(raw: DataFrame) -> CommerceMarts:
    """Marts of a raw observation DataFrame (``order_payloads`` shape)."""
    return CommerceMarts(CurrentState(raw))
