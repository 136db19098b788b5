-- Sales decline review of the latest week against the week before: target, companion and reversal metrics, and
-- breakdowns of sales before reversal by store region, item category and item brand with contributions.
WITH lines AS (
  SELECT CAST(oi.order_time AS DATE) AS d, oi.sales_before_reversal_amount AS v,
         coalesce(s.region, '(null)') AS store_region, coalesce(i.category, '(null)') AS item_category,
         coalesce(i.brand, '(null)') AS item_brand
  FROM order_items_mart oi
  LEFT JOIN store_dimension s ON s.store_id = oi.store_id LEFT JOIN item_dimension i ON i.item_id = oi.item_id
  WHERE oi.order_time IS NOT NULL
), win AS (
  SELECT w.*, 'current' AS label, cur_start AS s, cur_end AS e FROM latest_week w
  UNION ALL SELECT w.*, 'previous', prev_start, prev_end FROM latest_week w
), totals AS (
  SELECT label,
         (SELECT coalesce(sum(sales_before_reversal_amount), 0) FROM order_items_mart
           WHERE CAST(order_time AS DATE) BETWEEN s AND e)::DOUBLE AS sbr,
         (SELECT count(DISTINCT order_id) FROM orders_mart WHERE CAST(order_time AS DATE) BETWEEN s AND e)::DOUBLE AS oc,
         (SELECT coalesce(sum(sales_reversal_amount), 0) FROM refund_items_mart
           WHERE CAST(refund_time AS DATE) BETWEEN s AND e)::DOUBLE AS rev,
         (SELECT count(DISTINCT refund_id) FROM refunds_mart WHERE CAST(refund_time AS DATE) BETWEEN s AND e)::DOUBLE AS rc
  FROM win
), metric_rows AS (
  SELECT 'target' AS section, 'sales_before_reversal' AS metric_name, label, sbr AS v FROM totals
  UNION ALL SELECT 'companion', 'order_count', label, oc FROM totals
  UNION ALL SELECT 'companion', 'average_order_value', label, CASE WHEN oc <> 0 THEN sbr / oc END FROM totals
  UNION ALL SELECT 'reversal', 'sales_reversal_amount', label, rev FROM totals
  UNION ALL SELECT 'reversal', 'refund_count', label, rc FROM totals
), metrics AS (
  SELECT section, metric_name, max(v) FILTER (WHERE label = 'current') AS cur,
         max(v) FILTER (WHERE label = 'previous') AS prev
  FROM metric_rows GROUP BY section, metric_name
), lens_rows AS (
  SELECT 'store_region' AS lens, store_region AS member, d, v FROM lines
  UNION ALL SELECT 'item_category', item_category, d, v FROM lines
  UNION ALL SELECT 'item_brand', item_brand, d, v FROM lines
), members AS (
  SELECT lens, member, coalesce(sum(v) FILTER (WHERE d BETWEEN cur_start AND cur_end), 0)::DOUBLE AS cur,
         coalesce(sum(v) FILTER (WHERE d BETWEEN prev_start AND prev_end), 0)::DOUBLE AS prev
  FROM lens_rows, latest_week WHERE d BETWEEN prev_start AND cur_end GROUP BY lens, member
), total_change AS (
  SELECT max(sbr) FILTER (WHERE label = 'current') - max(sbr) FILTER (WHERE label = 'previous') AS tc FROM totals
)
SELECT section, metric_name, NULL::VARCHAR AS lens, NULL::VARCHAR AS member, cur AS current_value,
       prev AS previous_value, cur - prev AS change,
       CASE WHEN prev <> 0 THEN round_even((cur - prev) / prev * 100.0, 4) END AS growth_pct,
       NULL::DOUBLE AS contribution_pct
FROM metrics
UNION ALL
SELECT 'breakdown', 'sales_before_reversal', lens, member, cur, prev, cur - prev,
       CASE WHEN prev <> 0 THEN round_even((cur - prev) / prev * 100.0, 4) END,
       CASE WHEN tc <> 0 THEN round_even((cur - prev) / tc * 100.0, 4) END
FROM members, total_change
