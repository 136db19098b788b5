-- Daily gross sales, net before reversal, units and orders with items by store region (store through the order).
SELECT CAST(oi.order_time AS DATE) AS metric_day, s.region AS store_region,
       sum(oi.gross_sales_amount)::DECIMAL(18, 2) AS gross_sales,
       sum(oi.sales_before_reversal_amount)::DECIMAL(18, 2) AS sales_before_reversal,
       sum(oi.ordered_quantity)::BIGINT AS units_ordered,
       count(DISTINCT oi.order_id) AS orders_with_item
FROM order_items_mart oi
LEFT JOIN store_dimension s ON s.store_id = oi.store_id
WHERE oi.order_time IS NOT NULL
GROUP BY 1, 2
