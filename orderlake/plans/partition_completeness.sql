-- For each of the 30 days before the report day: whether all nine mart partitions are materialized, and which
-- are missing (sorted). Report time as in overdue_partitions.
WITH params AS (
  SELECT (max(CAST(partition_key AS DATE)) + INTERVAL 1 DAY + INTERVAL 6 HOUR)::TIMESTAMP AS as_of FROM asset_runs
), assets AS (
  SELECT unnest(['orders', 'order_items', 'payment_transactions', 'refunds', 'refund_items', 'fulfillments',
                 'fulfillment_items', 'fulfillment_events', 'order_lifecycle_snapshot']) AS asset_key
), days AS (
  SELECT CAST(CAST(as_of AS DATE) - CAST(k AS INTEGER) AS DATE) AS partition_day FROM params, range(1, 31) t(k)
), done AS (
  SELECT DISTINCT asset_key, CAST(partition_key AS DATE) AS partition_day
  FROM asset_runs, params WHERE materialized AND created_at::TIMESTAMP <= as_of
), missing AS (
  SELECT d.partition_day, a.asset_key
  FROM days d, assets a
  WHERE NOT EXISTS (SELECT 1 FROM done x WHERE x.asset_key = a.asset_key AND x.partition_day = d.partition_day)
)
SELECT d.partition_day,
       count(m.asset_key) = 0 AS complete,
       coalesce(list_sort(list(m.asset_key) FILTER (WHERE m.asset_key IS NOT NULL)), []::VARCHAR[]) AS missing_assets,
       count(m.asset_key)::INTEGER AS missing_count
FROM days d LEFT JOIN missing m USING (partition_day)
GROUP BY d.partition_day
