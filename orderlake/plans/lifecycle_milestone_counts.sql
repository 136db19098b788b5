-- Orders reaching each lifecycle milestone, counted on the UTC day of that milestone (long form).
SELECT metric_name, metric_day, value FROM (
  SELECT 'lifecycle_order_count' AS metric_name, CAST(order_time AS DATE) AS metric_day,
         count(DISTINCT order_id)::BIGINT AS value
  FROM order_lifecycle_snapshot WHERE order_time IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'paid_order_count', CAST(first_paid_at AS DATE), sum(paid_flag)::BIGINT
  FROM order_lifecycle_snapshot WHERE first_paid_at IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'fulfillment_started_order_count', CAST(first_fulfillment_at AS DATE), sum(fulfillment_started_flag)::BIGINT
  FROM order_lifecycle_snapshot WHERE first_fulfillment_at IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'in_transit_order_count', CAST(first_in_transit_at AS DATE), sum(shipped_flag)::BIGINT
  FROM order_lifecycle_snapshot WHERE first_in_transit_at IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'delivered_order_count', CAST(first_delivered_at AS DATE), sum(delivered_flag)::BIGINT
  FROM order_lifecycle_snapshot WHERE first_delivered_at IS NOT NULL GROUP BY 2
) t
WHERE value > 0
