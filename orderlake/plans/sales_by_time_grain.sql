-- Gross sales, net before reversal, orders and average order value per week (from Monday) and per month.
WITH grains AS (SELECT unnest(['week', 'month']) AS grain),
items AS (
  SELECT g.grain, CAST(date_trunc(g.grain, oi.order_time) AS DATE) AS period_start,
         sum(oi.gross_sales_amount) AS gross_sales, sum(oi.sales_before_reversal_amount) AS sbr
  FROM order_items_mart oi, grains g WHERE oi.order_time IS NOT NULL GROUP BY 1, 2
), orders AS (
  SELECT g.grain, CAST(date_trunc(g.grain, o.order_time) AS DATE) AS period_start, count(DISTINCT o.order_id) AS n
  FROM orders_mart o, grains g WHERE o.order_time IS NOT NULL GROUP BY 1, 2
)
SELECT grain, period_start, i.gross_sales::DECIMAL(18, 2) AS gross_sales,
       coalesce(i.sbr, 0)::DECIMAL(18, 2) AS sales_before_reversal, o.n::BIGINT AS order_count,
       coalesce(i.sbr, 0)::DOUBLE / o.n AS average_order_value
FROM orders o LEFT JOIN items i USING (grain, period_start)
WHERE o.n > 0
