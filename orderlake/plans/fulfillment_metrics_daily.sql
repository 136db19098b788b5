-- Daily shipping metrics in long form; rows with a NULL time or a NULL value are left out.
SELECT metric_name, metric_day, value FROM (
  SELECT 'shipment_count' AS metric_name, CAST(in_transit_at AS DATE) AS metric_day, sum(shipped_flag)::DOUBLE AS value
  FROM fulfillments_mart WHERE in_transit_at IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'delivery_count', CAST(delivered_at AS DATE), sum(delivered_flag)::DOUBLE
  FROM fulfillments_mart WHERE delivered_at IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'average_time_to_ship_minutes', CAST(order_time AS DATE), avg(time_to_ship_minutes)
  FROM fulfillments_mart WHERE order_time IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'average_delivery_duration_minutes', CAST(in_transit_at AS DATE), avg(delivery_duration_minutes)
  FROM fulfillments_mart WHERE in_transit_at IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'units_shipped', CAST(in_transit_at AS DATE), sum(shipped_quantity)::DOUBLE
  FROM fulfillment_items_mart WHERE in_transit_at IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'units_delivered', CAST(delivered_at AS DATE), sum(delivered_quantity)::DOUBLE
  FROM fulfillment_items_mart WHERE delivered_at IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'fulfillment_event_count', CAST(event_time AS DATE), count(*)::DOUBLE
  FROM fulfillment_events_mart WHERE event_time IS NOT NULL GROUP BY 2
) t
WHERE value IS NOT NULL
