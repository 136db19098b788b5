-- Mart rows whose required columns are NULL: one row per (table, column, row key).
SELECT 'orders_mart' AS table_name, c AS column_name, order_id AS row_key FROM orders_mart,
       (SELECT unnest(['order_id', 'store_id', 'order_time']) AS c)
WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'store_id' AND store_id IS NULL)
   OR (c = 'order_time' AND order_time IS NULL)
UNION ALL
SELECT 'order_items_mart', c, line_item_id FROM order_items_mart,
       (SELECT unnest(['line_item_id', 'order_id', 'item_id', 'order_time', 'gross_sales_amount']) AS c)
WHERE (c = 'line_item_id' AND line_item_id IS NULL) OR (c = 'order_id' AND order_id IS NULL)
   OR (c = 'item_id' AND item_id IS NULL) OR (c = 'order_time' AND order_time IS NULL)
   OR (c = 'gross_sales_amount' AND gross_sales_amount IS NULL)
UNION ALL
SELECT 'payment_transactions_mart', c, payment_transaction_id FROM payment_transactions_mart,
       (SELECT unnest(['payment_transaction_id', 'order_id']) AS c)
WHERE (c = 'payment_transaction_id' AND payment_transaction_id IS NULL) OR (c = 'order_id' AND order_id IS NULL)
UNION ALL
SELECT 'refunds_mart', c, refund_id FROM refunds_mart, (SELECT unnest(['refund_id', 'order_id']) AS c)
WHERE (c = 'refund_id' AND refund_id IS NULL) OR (c = 'order_id' AND order_id IS NULL)
UNION ALL
SELECT 'refund_items_mart', c, refund_line_item_id FROM refund_items_mart,
       (SELECT unnest(['refund_line_item_id', 'refund_id']) AS c)
WHERE (c = 'refund_line_item_id' AND refund_line_item_id IS NULL) OR (c = 'refund_id' AND refund_id IS NULL)
UNION ALL
SELECT 'fulfillments_mart', c, fulfillment_id FROM fulfillments_mart, (SELECT unnest(['fulfillment_id', 'order_id']) AS c)
WHERE (c = 'fulfillment_id' AND fulfillment_id IS NULL) OR (c = 'order_id' AND order_id IS NULL)
UNION ALL
SELECT 'fulfillment_items_mart', c, fulfillment_line_item_id FROM fulfillment_items_mart,
       (SELECT unnest(['fulfillment_line_item_id', 'fulfillment_id']) AS c)
WHERE (c = 'fulfillment_line_item_id' AND fulfillment_line_item_id IS NULL)
   OR (c = 'fulfillment_id' AND fulfillment_id IS NULL)
UNION ALL
SELECT 'fulfillment_events_mart', c, fulfillment_event_id FROM fulfillment_events_mart,
       (SELECT unnest(['fulfillment_event_id', 'fulfillment_id']) AS c)
WHERE (c = 'fulfillment_event_id' AND fulfillment_event_id IS NULL) OR (c = 'fulfillment_id' AND fulfillment_id IS NULL)
UNION ALL
SELECT 'order_lifecycle_snapshot', c, order_id FROM order_lifecycle_snapshot, (SELECT unnest(['order_id', 'order_time']) AS c)
WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'order_time' AND order_time IS NULL)
