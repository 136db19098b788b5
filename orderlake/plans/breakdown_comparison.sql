-- Gross sales of the latest week against the week before, by store region ('(null)' for unmatched), with each
-- region's share of the total change and its rank by change.
WITH f AS (
  SELECT coalesce(s.region, '(null)') AS member, CAST(oi.order_time AS DATE) AS d, oi.gross_sales_amount AS v
  FROM order_items_mart oi LEFT JOIN store_dimension s ON s.store_id = oi.store_id
  WHERE oi.order_time IS NOT NULL
), per AS (
  SELECT member, coalesce(sum(v) FILTER (WHERE d BETWEEN cur_start AND cur_end), 0)::DOUBLE AS cur,
         coalesce(sum(v) FILTER (WHERE d BETWEEN prev_start AND prev_end), 0)::DOUBLE AS prev
  FROM f, latest_week WHERE d BETWEEN prev_start AND cur_end GROUP BY member
), tot AS (
  SELECT coalesce(sum(v) FILTER (WHERE d BETWEEN cur_start AND cur_end), 0)::DOUBLE
         - coalesce(sum(v) FILTER (WHERE d BETWEEN prev_start AND prev_end), 0)::DOUBLE AS total_change
  FROM f, latest_week
)
SELECT member, cur AS current_value, prev AS previous_value, cur - prev AS change,
       CASE WHEN prev <> 0 THEN round_even((cur - prev) / prev * 100.0, 4) END AS growth_pct,
       CASE WHEN total_change <> 0 THEN round_even((cur - prev) / total_change * 100.0, 4) END AS contribution_pct,
       row_number() OVER (ORDER BY cur - prev DESC, member)::INTEGER AS rank_by_change
FROM per, tot
