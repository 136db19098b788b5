-- Raw rows in the most recent daily source window [latest updated day - 5 minutes, next day).
WITH p AS (
  SELECT (CAST(max(order_updated_at) AS DATE) - INTERVAL 5 MINUTE)::TIMESTAMP AS s,
         (CAST(max(order_updated_at) AS DATE) + INTERVAL 1 DAY)::TIMESTAMP AS e
  FROM order_payloads
)
SELECT p.s AS window_start, p.e AS window_end, count(o.order_updated_at) AS row_count,
       count(o.order_updated_at) > 0 AS passed
FROM p LEFT JOIN order_payloads o ON o.order_updated_at::TIMESTAMP >= p.s AND o.order_updated_at::TIMESTAMP < p.e
GROUP BY p.s, p.e
