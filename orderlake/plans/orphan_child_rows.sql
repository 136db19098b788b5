-- Child rows whose non-NULL parent key has no row in the parent mart.
SELECT 'order_items_mart' AS child_table, 'orders_mart' AS parent_table, c.line_item_id AS child_key,
       c.order_id AS parent_key
FROM order_items_mart c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM orders_mart)
UNION ALL
SELECT 'payment_transactions_mart', 'orders_mart', c.payment_transaction_id, c.order_id FROM payment_transactions_mart c
WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM orders_mart)
UNION ALL
SELECT 'refunds_mart', 'orders_mart', c.refund_id, c.order_id FROM refunds_mart c
WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM orders_mart)
UNION ALL
SELECT 'refund_items_mart', 'refunds_mart', c.refund_line_item_id, c.refund_id FROM refund_items_mart c
WHERE c.refund_id IS NOT NULL AND c.refund_id NOT IN (SELECT refund_id FROM refunds_mart)
UNION ALL
SELECT 'refund_items_mart', 'order_items_mart', c.refund_line_item_id, c.line_item_id FROM refund_items_mart c
WHERE c.line_item_id IS NOT NULL AND c.line_item_id NOT IN (SELECT line_item_id FROM order_items_mart)
UNION ALL
SELECT 'fulfillments_mart', 'orders_mart', c.fulfillment_id, c.order_id FROM fulfillments_mart c
WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM orders_mart)
UNION ALL
SELECT 'fulfillment_items_mart', 'fulfillments_mart', c.fulfillment_line_item_id, c.fulfillment_id
FROM fulfillment_items_mart c
WHERE c.fulfillment_id IS NOT NULL AND c.fulfillment_id NOT IN (SELECT fulfillment_id FROM fulfillments_mart)
UNION ALL
SELECT 'fulfillment_events_mart', 'fulfillments_mart', c.fulfillment_event_id, c.fulfillment_id
FROM fulfillment_events_mart c
WHERE c.fulfillment_id IS NOT NULL AND c.fulfillment_id NOT IN (SELECT fulfillment_id FROM fulfillments_mart)
