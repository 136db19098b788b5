-- The first 25 distinct non-null item categories found on order-item rows, in ascending (binary) order.
SELECT DISTINCT i.category AS dimension_value
FROM order_items_mart oi
JOIN item_dimension i ON i.item_id = oi.item_id
WHERE i.category IS NOT NULL AND oi.order_time IS NOT NULL
ORDER BY dimension_value
LIMIT 25
