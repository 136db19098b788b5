-- The latest week of orders (7 days ending on the latest order creation day) against the 7 days before it.
WITH params AS (
  SELECT max(CAST(try_cast(payload::JSON->>'$.createdAt' AS TIMESTAMPTZ) AS DATE)) AS e
  FROM order_payloads
  WHERE json_valid(payload) AND payload::JSON->>'$.id' IS NOT NULL
    AND try_cast(payload::JSON->>'$.updatedAt' AS TIMESTAMPTZ) IS NOT NULL
), w AS (
  SELECT 'current' AS win, e - 6 AS s, e AS e FROM params UNION ALL SELECT 'previous', e - 13, e - 7 FROM params
), vals AS (
  SELECT w.win,
         (SELECT coalesce(sum(gross_sales_amount), 0) FROM order_items_mart
           WHERE CAST(order_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE AS gross_sales,
         (SELECT coalesce(sum(sales_before_reversal_amount), 0) FROM order_items_mart
           WHERE CAST(order_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE AS sbr,
         (SELECT count(DISTINCT order_id) FROM orders_mart WHERE CAST(order_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE
           AS order_count,
         (SELECT coalesce(sum(sales_reversal_amount), 0) FROM refund_items_mart
           WHERE CAST(refund_time AS DATE) BETWEEN w.s AND w.e)::DOUBLE AS reversal
  FROM w
), long_form AS (
  SELECT win, 'gross_sales' AS metric_name, gross_sales AS v FROM vals
  UNION ALL SELECT win, 'sales_before_reversal', sbr FROM vals
  UNION ALL SELECT win, 'order_count', order_count FROM vals
  UNION ALL SELECT win, 'average_order_value', CASE WHEN order_count <> 0 THEN sbr / order_count END FROM vals
  UNION ALL SELECT win, 'sales_reversal_amount', reversal FROM vals
  UNION ALL SELECT win, 'activity_net_sales', sbr - reversal FROM vals
), piv AS (
  SELECT metric_name, max(v) FILTER (WHERE win = 'current') AS cur, max(v) FILTER (WHERE win = 'previous') AS prev
  FROM long_form GROUP BY metric_name
)
SELECT metric_name, cur AS current_value, prev AS previous_value, cur - prev AS change,
       CASE WHEN prev <> 0 THEN round_even((cur - prev) / prev * 100.0, 4) END AS growth_pct
FROM piv
