-- Orders whose milestones break time order: milestones before the order, or delivery before transit.
SELECT order_id, violation_count
FROM (
  SELECT order_id,
         (coalesce(first_authorized_at < order_time, false)::INTEGER
          + coalesce(first_paid_at < order_time, false)::INTEGER
          + coalesce(first_refund_at < order_time, false)::INTEGER
          + coalesce(first_fulfillment_at < order_time, false)::INTEGER
          + coalesce(first_in_transit_at < order_time, false)::INTEGER
          + coalesce(first_delivered_at < order_time, false)::INTEGER
          + coalesce(cancelled_at < order_time, false)::INTEGER
          + coalesce(closed_at < order_time, false)::INTEGER
          + coalesce(first_delivered_at < first_in_transit_at, false)::INTEGER)::INTEGER AS violation_count
  FROM order_lifecycle_snapshot
) t
WHERE violation_count > 0
