"""Raw order documents -> ten business-version tables.

Each collection of the order document is exploded on its own (never two
arrays at once, so no cross product), projected to business columns and
collapsed into versions. A table is described by a :class:`VersionSpec`:
its rows, business key, business columns and source clock.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import iso_ts, money
from orderlake.operators.versions import collapse_sightings
from orderlake.sources.order_payloads import parsed_observations


@dataclass(frozen=True)
class VersionSpec:
    name: str
    key: list[str]
    business: list[str]
    rows: Callable[[DataFrame], DataFrame]
    """parsed observations -> sightings with key, business, source_clock, extracted_at, batch_id"""
    part: str
    """the part of the order document that holds the rows"""

    @property
    def columns(self) -> list[str]:
        return self.key + self.business


#: Optional grouping columns carried through the extractors untouched (e.g. the window of a bulk backfill).
CARRIED = ["window_day"]


def _carried(df: DataFrame) -> list[str]:
    return [c for c in CARRIED if c in df.columns]


def _tail(clock: Column, df: DataFrame) -> list:
    return [clock.alias("source_clock"), F.col("extracted_at"), F.col("batch_id"), *_carried(df)]


def _order_rows(p: DataFrame) -> DataFrame:
    o = "o."
    return p.select(
        F.col(o + "id").alias("order_id"),
        F.col(o + "name").alias("order_name"),
        F.col(o + "customer.id").alias("store_id"),
        iso_ts(o + "createdAt").alias("created_at"),
        iso_ts(o + "processedAt").alias("processed_at"),
        iso_ts(o + "cancelledAt").alias("cancelled_at"),
        iso_ts(o + "closedAt").alias("closed_at"),
        F.col(o + "displayFinancialStatus").alias("financial_status"),
        F.col(o + "displayFulfillmentStatus").alias("fulfillment_status"),
        F.col(o + "currencyCode").alias("currency_code"),
        money(o + "originalTotalPriceSet.shopMoney.amount").alias("original_total_amount"),
        money(o + "currentTotalPriceSet.shopMoney.amount").alias("current_total_amount"),
        money(o + "currentTotalDiscountsSet.shopMoney.amount").alias("current_total_discount_amount"),
        money(o + "totalRefundedSet.shopMoney.amount").alias("total_refunded_amount"),
        *_tail(F.col("order_clock"), p),
    )


def _lines(p: DataFrame) -> DataFrame:
    return p.select("o.id", "order_clock", "extracted_at", "batch_id", *_carried(p),
                    F.explode("o.lineItems.nodes").alias("li"))


def _line_rows(p: DataFrame) -> DataFrame:
    lines = _lines(p)
    return lines.select(
        F.col("li.id").alias("line_item_id"),
        F.col("id").alias("order_id"),
        F.col("li.product.id").alias("item_id"),
        F.col("li.variant.id").alias("variant_id"),
        F.col("li.sku").alias("sku"),
        F.col("li.title").alias("item_title"),
        F.col("li.quantity").try_cast("bigint").alias("quantity"),
        F.col("li.currentQuantity").try_cast("bigint").alias("current_quantity"),
        F.col("li.refundableQuantity").try_cast("bigint").alias("refundable_quantity"),
        F.col("li.unfulfilledQuantity").try_cast("bigint").alias("unfulfilled_quantity"),
        money("li.originalUnitPriceSet.shopMoney.amount").alias("original_unit_price"),
        money("li.originalTotalSet.shopMoney.amount").alias("original_total_amount"),
        money("li.totalDiscountSet.shopMoney.amount").alias("source_line_discount_amount"),
        F.col("li.originalTotalSet.shopMoney.currencyCode").alias("currency_code"),
        *_tail(F.col("order_clock"), lines),
    )


def _allocation_rows(p: DataFrame) -> DataFrame:
    da = _lines(p).select(
        "id", "order_clock", "extracted_at", "batch_id", *_carried(p), F.col("li.id").alias("line_item_id"),
        F.explode("li.discountAllocations").alias("da"),
    )
    return da.where(F.col("da").isNotNull()).select(
        "line_item_id",
        F.col("da.discountApplication.index").try_cast("int").alias("discount_application_index"),
        F.col("id").alias("order_id"),
        F.col("da.discountApplication.__typename").alias("discount_application_type"),
        F.col("da.discountApplication.allocationMethod").alias("allocation_method"),
        F.col("da.discountApplication.targetSelection").alias("target_selection"),
        F.col("da.discountApplication.targetType").alias("target_type"),
        money("da.allocatedAmountSet.shopMoney.amount").alias("allocated_amount"),
        F.col("da.allocatedAmountSet.shopMoney.currencyCode").alias("currency_code"),
        *_tail(F.col("order_clock"), da),
    )


def _transaction_rows(p: DataFrame) -> DataFrame:
    t = p.select("o.id", "order_clock", "extracted_at", "batch_id", *_carried(p), F.explode("o.transactions").alias("t"))
    return t.where(F.col("t").isNotNull()).select(
        F.col("t.id").alias("transaction_id"),
        F.col("id").alias("order_id"),
        F.col("t.parentTransaction.id").alias("parent_transaction_id"),
        F.col("t.kind").alias("kind"),
        F.col("t.status").alias("status"),
        F.col("t.gateway").alias("gateway"),
        iso_ts("t.createdAt").alias("created_at"),
        iso_ts("t.processedAt").alias("processed_at"),
        money("t.amountSet.shopMoney.amount").alias("amount"),
        F.col("t.amountSet.shopMoney.currencyCode").alias("currency_code"),
        F.col("t.test").try_cast("boolean").alias("is_test"),
        F.col("t.errorCode").alias("error_code"),
        *_tail(F.col("order_clock"), t),
    )


def _refunds(p: DataFrame) -> DataFrame:
    r = p.select("o.id", "extracted_at", "batch_id", *_carried(p), F.explode("o.refunds").alias("r"))
    return r.where(F.col("r").isNotNull()).withColumn("refund_clock", iso_ts("r.updatedAt"))


def _refund_rows(p: DataFrame) -> DataFrame:
    r = _refunds(p)
    return r.select(
        F.col("r.id").alias("refund_id"),
        F.col("id").alias("order_id"),
        iso_ts("r.createdAt").alias("created_at"),
        iso_ts("r.processedAt").alias("processed_at"),
        money("r.totalRefundedSet.shopMoney.amount").alias("total_refunded_amount"),
        F.col("r.totalRefundedSet.shopMoney.currencyCode").alias("currency_code"),
        *_tail(F.col("refund_clock"), r),
    )


def _refund_line_rows(p: DataFrame) -> DataFrame:
    rl = _refunds(p).select(
        "id", "refund_clock", "extracted_at", "batch_id", *_carried(p), F.col("r.id").alias("refund_id"),
        F.explode("r.refundLineItems.nodes").alias("rl"),
    )
    return rl.select(
        F.col("rl.id").alias("refund_line_item_id"),
        "refund_id",
        F.col("id").alias("order_id"),
        F.col("rl.lineItem.id").alias("line_item_id"),
        F.col("rl.quantity").try_cast("bigint").alias("quantity"),
        F.col("rl.restocked").try_cast("boolean").alias("restocked"),
        F.col("rl.restockType").alias("restock_type"),
        money("rl.subtotalSet.shopMoney.amount").alias("subtotal_amount"),
        money("rl.totalTaxSet.shopMoney.amount").alias("tax_amount"),
        F.col("rl.subtotalSet.shopMoney.currencyCode").alias("currency_code"),
        *_tail(F.col("refund_clock"), rl),
    )


def _refund_link_rows(p: DataFrame) -> DataFrame:
    rt = _refunds(p).select(
        "id", "refund_clock", "extracted_at", "batch_id", *_carried(p), F.col("r.id").alias("refund_id"),
        F.explode("r.transactions.nodes").alias("t"),
    )
    return rt.select(
        "refund_id",
        F.col("t.id").alias("transaction_id"),
        F.col("id").alias("order_id"),
        *_tail(F.col("refund_clock"), rt),
    )


def _fulfillments(p: DataFrame) -> DataFrame:
    f = p.select("o.id", "extracted_at", "batch_id", *_carried(p), F.explode("o.fulfillments").alias("f"))
    return f.where(F.col("f").isNotNull()).withColumn("fulfillment_clock", iso_ts("f.updatedAt"))


def _fulfillment_rows(p: DataFrame) -> DataFrame:
    f = _fulfillments(p)
    return f.select(
        F.col("f.id").alias("fulfillment_id"),
        F.col("id").alias("order_id"),
        F.col("f.name").alias("fulfillment_name"),
        F.col("f.status").alias("fulfillment_status"),
        F.col("f.displayStatus").alias("display_status"),
        iso_ts("f.createdAt").alias("fulfillment_created_at"),
        iso_ts("f.inTransitAt").alias("in_transit_at"),
        iso_ts("f.deliveredAt").alias("delivered_at"),
        iso_ts("f.estimatedDeliveryAt").alias("estimated_delivery_at"),
        F.col("f.location.id").alias("fulfillment_location_id"),
        F.col("f.location.name").alias("fulfillment_location_name"),
        F.col("f.totalQuantity").try_cast("bigint").alias("total_quantity"),
        F.col("f.requiresShipping").try_cast("boolean").alias("requires_shipping"),
        *_tail(F.col("fulfillment_clock"), f),
    )


def _fulfillment_line_rows(p: DataFrame) -> DataFrame:
    fl = _fulfillments(p).select(
        "id", "fulfillment_clock", "extracted_at", "batch_id", *_carried(p), F.col("f.id").alias("fulfillment_id"),
        F.explode("f.fulfillmentLineItems.nodes").alias("fl"),
    )
    return fl.select(
        F.col("fl.id").alias("fulfillment_line_item_id"),
        "fulfillment_id",
        F.col("id").alias("order_id"),
        F.col("fl.lineItem.id").alias("line_item_id"),
        F.col("fl.quantity").try_cast("bigint").alias("fulfilled_quantity"),
        *_tail(F.col("fulfillment_clock"), fl),
    )


def _fulfillment_event_rows(p: DataFrame) -> DataFrame:
    ev = _fulfillments(p).select(
        "id", "fulfillment_clock", "extracted_at", "batch_id", *_carried(p), F.col("f.id").alias("fulfillment_id"),
        F.explode("f.events.nodes").alias("e"),
    )
    return ev.select(
        F.col("e.id").alias("fulfillment_event_id"),
        "fulfillment_id",
        F.col("id").alias("order_id"),
        F.col("e.status").alias("event_status"),
        iso_ts("e.createdAt").alias("event_created_at"),
        iso_ts("e.happenedAt").alias("event_time"),
        iso_ts("e.estimatedDeliveryAt").alias("estimated_delivery_at"),
        F.col("e.message").alias("event_message"),
        F.col("e.city").alias("city"),
        F.col("e.province").alias("province"),
        F.col("e.country").alias("country"),
        F.col("e.zip").alias("zip"),
        F.col("e.latitude").try_cast("double").alias("latitude"),
        F.col("e.longitude").try_cast("double").alias("longitude"),
        *_tail(F.col("fulfillment_clock"), ev),
    )


SPECS: dict[str, VersionSpec] = {
    s.name: s
    for s in [
        VersionSpec("orders", ["order_id"], [
            "order_name", "store_id", "created_at", "processed_at", "cancelled_at", "closed_at",
            "financial_status", "fulfillment_status", "currency_code", "original_total_amount",
            "current_total_amount", "current_total_discount_amount", "total_refunded_amount"], _order_rows, "order"),
        VersionSpec("order_items", ["line_item_id"], [
            "order_id", "item_id", "variant_id", "sku", "item_title", "quantity", "current_quantity",
            "refundable_quantity", "unfulfilled_quantity", "original_unit_price", "original_total_amount",
            "source_line_discount_amount", "currency_code"], _line_rows, "lines"),
        VersionSpec("discount_allocations", ["line_item_id", "discount_application_index"], [
            "order_id", "discount_application_type", "allocation_method", "target_selection", "target_type",
            "allocated_amount", "currency_code"], _allocation_rows, "lines"),
        VersionSpec("transactions", ["transaction_id"], [
            "order_id", "parent_transaction_id", "kind", "status", "gateway", "created_at", "processed_at",
            "amount", "currency_code", "is_test", "error_code"], _transaction_rows, "transactions"),
        VersionSpec("refunds", ["refund_id"], [
            "order_id", "created_at", "processed_at", "total_refunded_amount", "currency_code"], _refund_rows, "refunds"),
        VersionSpec("refund_items", ["refund_line_item_id"], [
            "refund_id", "order_id", "line_item_id", "quantity", "restocked", "restock_type",
            "subtotal_amount", "tax_amount", "currency_code"], _refund_line_rows, "refunds"),
        VersionSpec("refund_transactions", ["refund_id", "transaction_id"], ["order_id"], _refund_link_rows, "refunds"),
        VersionSpec("fulfillments", ["fulfillment_id"], [
            "order_id", "fulfillment_name", "fulfillment_status", "display_status", "fulfillment_created_at",
            "in_transit_at", "delivered_at", "estimated_delivery_at", "fulfillment_location_id",
            "fulfillment_location_name", "total_quantity", "requires_shipping"], _fulfillment_rows, "fulfillments"),
        VersionSpec("fulfillment_items", ["fulfillment_line_item_id"], [
            "fulfillment_id", "order_id", "line_item_id", "fulfilled_quantity"], _fulfillment_line_rows, "fulfillments"),
        VersionSpec("fulfillment_events", ["fulfillment_event_id"], [
            "fulfillment_id", "order_id", "event_status", "event_created_at", "event_time",
            "estimated_delivery_at", "event_message", "city", "province", "country", "zip",
            "latitude", "longitude"], _fulfillment_event_rows, "fulfillments"),
    ]
}


def sightings(raw: DataFrame, table: str) -> DataFrame:
    """Business rows of one collection, one per sighting, before collapsing.

    Only the part of the documents that holds them is parsed, which costs less than to store whole parsed documents.
    """
    return SPECS[table].rows(parsed_observations(raw, [SPECS[table].part]))


def versions_of(rows: DataFrame, table: str) -> DataFrame:
    """Version table ``table`` from its sightings.

    Carried grouping columns (``window_day``) split the collapse into one version set per group.
    """
    spec = SPECS[table]
    return collapse_sightings(rows, spec.key, spec.business, group=_carried(rows))


def versions_from_parsed(parsed: DataFrame, table: str) -> DataFrame:
    """Version table ``table`` from parsed observations."""
    return versions_of(SPECS[table].rows(parsed), table)


def version_table(raw: DataFrame, table: str) -> DataFrame:
    """Version table ``table`` from raw observation rows (``order_payloads`` shape)."""
    return versions_of(sightings(raw, table), table)
