-- The latest week against the median of the seven previous weeks, for gross sales, net before reversal and orders.
WITH params AS (SELECT cur_end AS e FROM latest_week),
wins AS (
  SELECT 0 AS k, e - 6 AS s, e AS e FROM params
  UNION ALL SELECT k, e - CAST(7 * k + 6 AS INTEGER), e - CAST(7 * k AS INTEGER) FROM params,
                                                             (SELECT unnest(range(1, 8)) AS k)
), vals AS (
  SELECT w.k,
         (SELECT coalesce(sum(gross_sales_amount), 0) FROM order_items_mart
           WHERE CAST(order_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE AS gross_sales,
         (SELECT coalesce(sum(sales_before_reversal_amount), 0) FROM order_items_mart
           WHERE CAST(order_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE AS sales_before_reversal,
         (SELECT count(DISTINCT order_id) FROM orders_mart WHERE CAST(order_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE
           AS order_count
  FROM wins w
), long_form AS (
  SELECT k, 'gross_sales' AS metric_name, gross_sales AS v FROM vals
  UNION ALL SELECT k, 'sales_before_reversal', sales_before_reversal FROM vals
  UNION ALL SELECT k, 'order_count', order_count FROM vals
), per AS (
  SELECT metric_name, max(v) FILTER (WHERE k = 0) AS cur, list(v ORDER BY k) FILTER (WHERE k > 0) AS base
  FROM long_form GROUP BY metric_name
), med AS (
  SELECT metric_name, cur, base, list_sort(base)[4] AS median FROM per
)
SELECT metric_name, cur AS current_value, median AS baseline_value, cur - median AS change,
       CASE WHEN median = 0 THEN CASE WHEN cur = 0 THEN 0.0 END
            ELSE round_even((cur - median) / abs(median) * 100.0, 4) END AS relative_pct,
       CASE WHEN cur - median > 0 THEN 'UP' WHEN cur - median < 0 THEN 'DOWN' ELSE 'STABLE' END AS direction,
       CASE WHEN median = 0 THEN CASE WHEN cur = 0 THEN 'NORMAL' ELSE 'UNRESOLVED' END
            WHEN abs(round_even((cur - median) / abs(median) * 100.0, 4)) >= 35 THEN 'CRITICAL'
            WHEN abs(round_even((cur - median) / abs(median) * 100.0, 4)) >= 20 THEN 'WARNING'
            ELSE 'NORMAL' END AS state,
       list_position(base, median)::INTEGER AS reference_window
FROM med
