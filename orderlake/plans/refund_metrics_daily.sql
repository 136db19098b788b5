-- Daily refund metrics on a spine of refund and order days: refunds and processed amount by refund time,
-- reversals and units by refund time, reversals by the order day of the refunded line.
WITH spine AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS metric_day
  FROM (SELECT CAST(refund_time AS DATE) AS d FROM refund_items_mart WHERE refund_time IS NOT NULL
        UNION ALL SELECT CAST(order_time AS DATE) FROM refund_items_mart WHERE order_time IS NOT NULL
        UNION ALL SELECT CAST(refund_time AS DATE) FROM refunds_mart WHERE refund_time IS NOT NULL)
), r AS (
  SELECT CAST(refund_time AS DATE) AS metric_day, count(DISTINCT refund_id) AS refund_count,
         sum(total_refunded_amount) AS processed
  FROM refunds_mart WHERE refund_time IS NOT NULL GROUP BY 1
), ri AS (
  SELECT CAST(refund_time AS DATE) AS metric_day, sum(sales_reversal_amount) AS reversal, sum(refund_quantity) AS units
  FROM refund_items_mart WHERE refund_time IS NOT NULL GROUP BY 1
), cohort AS (
  SELECT CAST(order_time AS DATE) AS metric_day, sum(sales_reversal_amount) AS rev
  FROM refund_items_mart WHERE order_time IS NOT NULL GROUP BY 1
)
SELECT s.metric_day, r.refund_count::BIGINT AS refund_count, r.processed::DECIMAL(18, 2) AS refund_processed_amount,
       coalesce(ri.reversal, 0)::DECIMAL(18, 2) AS sales_reversal_amount, ri.units::BIGINT AS units_refunded,
       coalesce(c.rev, 0)::DECIMAL(18, 2) AS sales_reversal_by_order_cohort
FROM spine s LEFT JOIN r USING (metric_day) LEFT JOIN ri USING (metric_day) LEFT JOIN cohort c USING (metric_day)
