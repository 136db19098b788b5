"""Builders of order-API documents for tests (made-up orders, not real shop data)."""

from __future__ import annotations

import datetime as dt
import json

RAW_SCHEMA = ("shopify_order_id string, order_updated_at timestamp, extracted_at timestamp, batch_id string, "
              "source_file string, payload string")


def money(amount, currency="USD"):
    return {"shopMoney": {"amount": amount, "currencyCode": currency}}


def order(oid="gid://shop/Order/1", updated="2026-03-01T10:00:00Z", status="PAID", store="gid://shop/Customer/1",
          created="2026-03-01T09:00:00Z", lines=None, transactions=None, refunds=None, fulfillments=None, total="100.00"):
    return {
        "id": oid, "name": "#1", "createdAt": created, "processedAt": created, "updatedAt": updated,
        "cancelledAt": None, "closedAt": None, "displayFinancialStatus": status,
        "displayFulfillmentStatus": "UNFULFILLED", "currencyCode": "USD", "customer": {"id": store},
        "originalTotalPriceSet": money(total), "currentTotalPriceSet": money(total),
        "currentTotalDiscountsSet": money("0.00"), "totalRefundedSet": money("0.00"),
        "lineItems": {"nodes": lines if lines is not None else []},
        "transactions": transactions, "refunds": refunds if refunds is not None else [],
        "fulfillments": fulfillments if fulfillments is not None else [],
    }


def line(lid="gid://shop/LineItem/1", total="100.00", qty=1, allocations=None, title="  Sea Salt  ",
         product="gid://shop/Product/1", currency="USD"):
    return {
        "id": lid, "sku": "SKU-1", "title": title, "quantity": qty, "currentQuantity": qty,
        "refundableQuantity": qty, "unfulfilledQuantity": qty, "product": {"id": product},
        "variant": {"id": "gid://shop/ProductVariant/1"}, "originalUnitPriceSet": money(total, currency),
        "originalTotalSet": money(total, currency), "totalDiscountSet": money("0.00", currency),
        "discountAllocations": allocations,
    }


def allocation(amount="10.00", index=0, currency="USD"):
    return {"allocatedAmountSet": money(amount, currency),
            "discountApplication": {"__typename": "DiscountCodeApplication", "index": index,
                                    "allocationMethod": "ACROSS", "targetSelection": "ALL",
                                    "targetType": "LINE_ITEM"}}


def transaction(tid="gid://shop/OrderTransaction/1", kind="SALE", status="SUCCESS", test=False, amount="100.00",
                created="2026-03-01T09:05:00Z"):
    return {"id": tid, "kind": kind, "status": status, "gateway": "card", "createdAt": created,
            "processedAt": created, "test": test, "errorCode": None, "parentTransaction": None,
            "amountSet": money(amount)}


def fulfillment(fid="gid://shop/Fulfillment/1", created="2026-03-02T09:00:00Z", in_transit="2026-03-02T10:00:00Z",
                delivered="2026-03-04T10:00:00Z", updated="2026-03-04T10:00:00Z", line_id="gid://shop/LineItem/1",
                events=None):
    return {"id": fid, "name": "#F1", "status": "success", "displayStatus": "delivered", "createdAt": created,
            "updatedAt": updated, "inTransitAt": in_transit, "deliveredAt": delivered, "estimatedDeliveryAt": None,
            "totalQuantity": 1, "requiresShipping": True, "location": {"id": "L1", "name": "Depot"},
            "fulfillmentLineItems": {"nodes": [{"id": fid + "/line", "quantity": 1, "lineItem": {"id": line_id}}]},
            "events": {"nodes": events or []}}


def row(doc, extracted, batch="b1", source="landing/f1.jsonl", text=None):
    """One raw observation row (the document as JSON text unless ``text`` is given)."""
    ts = dt.datetime.fromisoformat(extracted.replace("Z", "+00:00"))
    updated = None
    if isinstance(doc, dict) and doc.get("updatedAt"):
        updated = dt.datetime.fromisoformat(doc["updatedAt"].replace("Z", "+00:00"))
    oid = doc.get("id") if isinstance(doc, dict) else None
    return (oid, updated, ts, batch, source, text if text is not None else json.dumps(doc))
