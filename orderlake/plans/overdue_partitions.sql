-- Mart partitions of the 7 days before the report day that are past their deadline (next day 01:00 UTC)
-- without a materialized run created by the report time. Report time: 06:00 UTC on the day after the latest
-- partition day of the run log.
WITH params AS (
  SELECT (max(CAST(partition_key AS DATE)) + INTERVAL 1 DAY + INTERVAL 6 HOUR)::TIMESTAMP AS as_of FROM asset_runs
), assets AS (
  SELECT unnest(['orders', 'order_items', 'payment_transactions', 'refunds', 'refund_items', 'fulfillments',
                 'fulfillment_items', 'fulfillment_events', 'order_lifecycle_snapshot']) AS asset_key
), days AS (
  SELECT CAST(CAST(as_of AS DATE) - CAST(k AS INTEGER) AS DATE) AS partition_day FROM params, range(1, 8) t(k)
), grid AS (
  SELECT asset_key, partition_day, (partition_day + INTERVAL 1 DAY + INTERVAL 1 HOUR)::TIMESTAMP AS deadline
  FROM assets, days
), done AS (
  SELECT DISTINCT asset_key, CAST(partition_key AS DATE) AS partition_day
  FROM asset_runs, params WHERE materialized AND created_at::TIMESTAMP <= as_of
)
SELECT g.asset_key, g.partition_day, g.deadline
FROM grid g, params p
WHERE g.deadline <= p.as_of
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.asset_key = g.asset_key AND d.partition_day = g.partition_day)
