-- Per order day: orders, and those paid within 24 h, fulfilled within 3 days and delivered within 7 days of the
-- order (half-open windows), with the rates.
SELECT metric_day, base_orders, paid_24h, fulfilled_3d, delivered_7d,
       paid_24h / base_orders::DOUBLE AS order_to_paid_24h_rate,
       fulfilled_3d / base_orders::DOUBLE AS order_to_fulfillment_3d_rate,
       delivered_7d / base_orders::DOUBLE AS order_to_delivered_7d_rate
FROM (
  SELECT CAST(order_time AS DATE) AS metric_day, count(*) AS base_orders,
         count(*) FILTER (WHERE first_paid_at >= order_time AND first_paid_at < order_time + INTERVAL 24 HOUR) AS paid_24h,
         count(*) FILTER (WHERE first_fulfillment_at >= order_time
                          AND first_fulfillment_at < order_time + INTERVAL 3 DAY) AS fulfilled_3d,
         count(*) FILTER (WHERE first_delivered_at >= order_time
                          AND first_delivered_at < order_time + INTERVAL 7 DAY) AS delivered_7d
  FROM order_lifecycle_snapshot
  WHERE order_time IS NOT NULL
  GROUP BY 1
) t
