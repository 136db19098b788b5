"""Raw order-API observations: typed parse of the order document.

``order_payloads`` holds one row per sighting of an order with the document
as JSON text. Each document is parsed once with an explicit schema (see
:func:`parsed_observations`); unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import iso_ts, json_object

_MONEY = "struct<shopMoney: struct<amount: string, currencyCode: string>>"
_ID = "struct<id: string>"

_DISCOUNT_ALLOCATION = (
    f"struct<allocatedAmountSet: {_MONEY}, discountApplication: struct<__typename: string, `index`: string, "
    "allocationMethod: string, targetSelection: string, targetType: string>>"
)
_LINE_ITEM = (
    "struct<id: string, sku: string, title: string, quantity: string, currentQuantity: string, "
    "refundableQuantity: string, unfulfilledQuantity: string, "
    f"product: {_ID}, variant: {_ID}, originalUnitPriceSet: {_MONEY}, originalTotalSet: {_MONEY}, "
    f"totalDiscountSet: {_MONEY}, discountAllocations: array<{_DISCOUNT_ALLOCATION}>>"
)
_TRANSACTION = (
    "struct<id: string, kind: string, status: string, gateway: string, createdAt: string, processedAt: string, "
    f"test: string, errorCode: string, parentTransaction: {_ID}, amountSet: {_MONEY}>"
)
_REFUND_LINE = (
    "struct<id: string, quantity: string, restocked: string, restockType: string, "
    f"lineItem: {_ID}, subtotalSet: {_MONEY}, totalTaxSet: {_MONEY}>"
)
_REFUND = (
    "struct<id: string, createdAt: string, processedAt: string, updatedAt: string, "
    f"totalRefundedSet: {_MONEY}, refundLineItems: struct<nodes: array<{_REFUND_LINE}>>, "
    f"transactions: struct<nodes: array<{_ID}>>>"
)
_FULFILLMENT_EVENT = (
    "struct<id: string, status: string, createdAt: string, happenedAt: string, estimatedDeliveryAt: string, "
    "message: string, city: string, province: string, country: string, zip: string, "
    "latitude: string, longitude: string>"
)
_FULFILLMENT = (
    "struct<id: string, name: string, status: string, displayStatus: string, createdAt: string, "
    "updatedAt: string, inTransitAt: string, deliveredAt: string, estimatedDeliveryAt: string, "
    "totalQuantity: string, requiresShipping: string, location: struct<id: string, name: string>, "
    f"fulfillmentLineItems: struct<nodes: array<struct<id: string, quantity: string, lineItem: {_ID}>>>, "
    f"events: struct<nodes: array<{_FULFILLMENT_EVENT}>>>"
)

#: Fields of the order document besides its id and update time, by part: the order's own and its four collections.
#: Numbers and flags are read as text and cast where they are used, so that one odd value never costs the document.
PARTS = {
    "order": "name: string, createdAt: string, processedAt: string, cancelledAt: string, closedAt: string, "
             "displayFinancialStatus: string, displayFulfillmentStatus: string, currencyCode: string, "
             f"customer: {_ID}, originalTotalPriceSet: {_MONEY}, currentTotalPriceSet: {_MONEY}, "
             f"currentTotalDiscountsSet: {_MONEY}, totalRefundedSet: {_MONEY}",
    "lines": f"lineItems: struct<nodes: array<{_LINE_ITEM}>>",
    "transactions": f"transactions: array<{_TRANSACTION}>",
    "refunds": f"refunds: array<{_REFUND}>",
    "fulfillments": f"fulfillments: array<{_FULFILLMENT}>",
}


def order_schema(parts: Iterable[str] = tuple(PARTS)) -> str:
    """Schema of the order document with some of its parts."""
    return f"struct<{', '.join(['id: string', 'updatedAt: string', *(PARTS[part] for part in parts)])}>"


def parse_order(payload: Column, parts: Iterable[str] = tuple(PARTS)) -> Column:
    """Order struct of a payload column; NULL when the payload is not a JSON object."""
    return json_object(payload, order_schema(parts))


def _usable(o: Column) -> Column:
    return o["id"].isNotNull() & iso_ts(o["updatedAt"]).isNotNull()


def parsed_observations(raw: DataFrame, parts: Iterable[str] = tuple(PARTS)) -> DataFrame:
    """Usable observations: payload parses and carries ``id`` and ``updatedAt``.

    Output columns: ``o`` (typed order with the ``parts`` asked for), ``order_clock`` (payload updatedAt
    as UTC timestamp), ``extracted_at``, ``batch_id`` (and carried grouping
    columns such as ``window_day``). Other rows are ignored here; the raw
    load and the payload audit report them.

    The document is parsed exactly once per row: the parsed struct is
    produced inside a generator that also applies the validity test, so the
    optimizer cannot copy the parse into a pushed-down filter or split it
    into one parse per field.
    """
    carried = [c for c in ("window_day",) if c in raw.columns]
    one = F.filter(F.array(parse_order(F.col("payload"), parts)), _usable)
    parsed = raw.select(F.explode(one).alias("o"), F.col("extracted_at"), F.col("batch_id"), *carried)
    return parsed.select("o", iso_ts("o.updatedAt").alias("order_clock"), "extracted_at", "batch_id", *carried)
