-- Daily payment metrics: transactions by creation day, amounts by processing day, collections by order day.
WITH created AS (
  SELECT CAST(transaction_created_at AS DATE) AS metric_day, count(DISTINCT payment_transaction_id) AS n
  FROM payment_transactions_mart WHERE transaction_created_at IS NOT NULL GROUP BY 1
), processed AS (
  SELECT CAST(transaction_processed_at AS DATE) AS metric_day, sum(authorized_amount) AS a, sum(collected_amount) AS c,
         sum(successful_refund_amount) AS r
  FROM payment_transactions_mart WHERE transaction_processed_at IS NOT NULL GROUP BY 1
), cohort AS (
  SELECT CAST(order_time AS DATE) AS metric_day, sum(collected_amount) AS c
  FROM payment_transactions_mart WHERE order_time IS NOT NULL GROUP BY 1
), days AS (
  SELECT metric_day FROM created UNION SELECT metric_day FROM processed UNION SELECT metric_day FROM cohort
)
SELECT d.metric_day, cr.n::BIGINT AS payment_transaction_count, p.a::DECIMAL(18, 2) AS authorized_payment_amount,
       p.c::DECIMAL(18, 2) AS collected_payment_amount, p.r::DECIMAL(18, 2) AS successful_payment_refund_amount,
       co.c::DECIMAL(18, 2) AS collected_payment_by_order_cohort
FROM days d LEFT JOIN created cr USING (metric_day) LEFT JOIN processed p USING (metric_day)
LEFT JOIN cohort co USING (metric_day)
