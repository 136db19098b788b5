-- Daily gross sales, discount and units by the current item's category, subcategory and brand.
SELECT CAST(oi.order_time AS DATE) AS metric_day, i.category AS item_category, i.subcategory AS item_subcategory,
       i.brand AS item_brand,
       sum(oi.gross_sales_amount)::DECIMAL(18, 2) AS gross_sales,
       sum(oi.discount_amount)::DECIMAL(18, 2) AS discount_amount,
       sum(oi.ordered_quantity)::BIGINT AS units_ordered
FROM order_items_mart oi
LEFT JOIN item_dimension i ON i.item_id = oi.item_id
WHERE oi.order_time IS NOT NULL
GROUP BY 1, 2, 3, 4
