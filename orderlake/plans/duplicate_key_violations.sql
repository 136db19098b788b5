-- Keys occurring more than once in the marts, the line discounts and the current masters.
SELECT 'orders_mart' AS table_name, order_id AS key_value, count(*) AS occurrences FROM orders_mart GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items_mart', line_item_id, count(*) FROM order_items_mart GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'line_item_discounts', coalesce(line_item_id, '') || '|' || coalesce(currency_code, ''), count(*)
  FROM line_item_discounts GROUP BY line_item_id, currency_code HAVING count(*) > 1
UNION ALL SELECT 'payment_transactions_mart', payment_transaction_id, count(*) FROM payment_transactions_mart GROUP BY 2
  HAVING count(*) > 1
UNION ALL SELECT 'refunds_mart', refund_id, count(*) FROM refunds_mart GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'refund_items_mart', refund_line_item_id, count(*) FROM refund_items_mart GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fulfillments_mart', fulfillment_id, count(*) FROM fulfillments_mart GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fulfillment_items_mart', fulfillment_line_item_id, count(*) FROM fulfillment_items_mart GROUP BY 2
  HAVING count(*) > 1
UNION ALL SELECT 'fulfillment_events_mart', fulfillment_event_id, count(*) FROM fulfillment_events_mart GROUP BY 2
  HAVING count(*) > 1
UNION ALL SELECT 'order_lifecycle_snapshot', order_id, count(*) FROM order_lifecycle_snapshot GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'item_dimension', item_id, count(*) FROM item_dimension GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'store_dimension', store_id, count(*) FROM store_dimension GROUP BY 2 HAVING count(*) > 1
