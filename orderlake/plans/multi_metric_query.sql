-- Gross sales by order day, collected payments by processing day and refunds by refund day, each by the region
-- of the order's store; one row per (day, region) where any metric has rows (a NULL region is one group).
WITH orders AS (
  SELECT o.order_id, s.region FROM orders_mart o LEFT JOIN store_dimension s ON s.store_id = o.store_id
), g AS (
  SELECT CAST(oi.order_time AS DATE) AS metric_day, s.region AS store_region, sum(oi.gross_sales_amount) AS v
  FROM order_items_mart oi LEFT JOIN store_dimension s ON s.store_id = oi.store_id
  WHERE oi.order_time IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT CAST(p.transaction_processed_at AS DATE) AS metric_day, o.region AS store_region, sum(p.collected_amount) AS v
  FROM payment_transactions_mart p LEFT JOIN orders o ON o.order_id = p.order_id
  WHERE p.transaction_processed_at IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT CAST(f.refund_time AS DATE) AS metric_day, o.region AS store_region, count(DISTINCT f.refund_id) AS v
  FROM refunds_mart f LEFT JOIN orders o ON o.order_id = f.order_id
  WHERE f.refund_time IS NOT NULL GROUP BY 1, 2
), keys AS (
  SELECT metric_day, store_region FROM g UNION SELECT metric_day, store_region FROM c
  UNION SELECT metric_day, store_region FROM r
)
SELECT k.metric_day, k.store_region, g.v::DECIMAL(18, 2) AS gross_sales, c.v::DECIMAL(18, 2) AS collected_payment_amount,
       r.v::BIGINT AS refund_count
FROM keys k
LEFT JOIN g ON g.metric_day = k.metric_day AND g.store_region IS NOT DISTINCT FROM k.store_region
LEFT JOIN c ON c.metric_day = k.metric_day AND c.store_region IS NOT DISTINCT FROM k.store_region
LEFT JOIN r ON r.metric_day = k.metric_day AND r.store_region IS NOT DISTINCT FROM k.store_region
