-- Net sales attributed to the order day: sales before reversal minus reversals of those orders' lines.
WITH spine AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS metric_day
  FROM (SELECT CAST(order_time AS DATE) AS d FROM order_items_mart WHERE order_time IS NOT NULL
        UNION ALL SELECT CAST(order_time AS DATE) FROM refund_items_mart WHERE order_time IS NOT NULL)
), items AS (
  SELECT CAST(order_time AS DATE) AS metric_day, sum(sales_before_reversal_amount) AS sbr
  FROM order_items_mart WHERE order_time IS NOT NULL GROUP BY 1
), cohort AS (
  SELECT CAST(order_time AS DATE) AS metric_day, sum(sales_reversal_amount) AS rev
  FROM refund_items_mart WHERE order_time IS NOT NULL GROUP BY 1
)
SELECT s.metric_day, coalesce(i.sbr, 0)::DECIMAL(18, 2) AS sales_before_reversal,
       coalesce(c.rev, 0)::DECIMAL(18, 2) AS sales_reversal_by_order_cohort,
       (coalesce(i.sbr, 0) - coalesce(c.rev, 0))::DECIMAL(18, 2) AS order_cohort_net_sales
FROM spine s LEFT JOIN items i USING (metric_day) LEFT JOIN cohort c USING (metric_day)
