-- Gross sales by day for the store region with the most order lines (ties by name), over the 90 days ending on
-- the latest order creation day; days without matching rows are absent.
WITH scope AS (
  SELECT s.region FROM order_items_mart oi JOIN store_dimension s ON s.store_id = oi.store_id
  WHERE s.region IS NOT NULL GROUP BY s.region ORDER BY count(*) DESC, s.region LIMIT 1
), bounds AS (SELECT cur_end - 89 AS s, cur_end AS e FROM latest_week)
SELECT CAST(oi.order_time AS DATE) AS metric_day, sum(oi.gross_sales_amount)::DECIMAL(18, 2) AS metric_value
FROM order_items_mart oi
JOIN store_dimension st ON st.store_id = oi.store_id
JOIN scope ON scope.region = st.region, bounds
WHERE oi.order_time >= CAST(bounds.s AS TIMESTAMPTZ) AND oi.order_time < CAST(bounds.e + 1 AS TIMESTAMPTZ)
GROUP BY 1
