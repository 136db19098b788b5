-- Ten item brands with the largest change in gross sales (latest week against the week before) and ten with the
-- largest growth rate (NULL growth left out), ties by brand.
WITH f AS (
  SELECT coalesce(i.brand, '(null)') AS member, CAST(oi.order_time AS DATE) AS d, oi.gross_sales_amount AS v
  FROM order_items_mart oi LEFT JOIN item_dimension i ON i.item_id = oi.item_id
  WHERE oi.order_time IS NOT NULL
), per AS (
  SELECT member, coalesce(sum(v) FILTER (WHERE d BETWEEN cur_start AND cur_end), 0)::DOUBLE AS cur,
         coalesce(sum(v) FILTER (WHERE d BETWEEN prev_start AND prev_end), 0)::DOUBLE AS prev
  FROM f, latest_week WHERE d BETWEEN prev_start AND cur_end GROUP BY member
), rows AS (
  SELECT member, cur - prev AS change, CASE WHEN prev <> 0 THEN round_even((cur - prev) / prev * 100.0, 4) END AS growth_pct
  FROM per
)
SELECT list_name, rank, member, change, growth_pct FROM (
  SELECT 'change' AS list_name, row_number() OVER (ORDER BY change DESC, member)::INTEGER AS rank, member, change, growth_pct
  FROM rows
  UNION ALL
  SELECT 'growth', row_number() OVER (ORDER BY growth_pct DESC, member)::INTEGER, member, change, growth_pct
  FROM rows WHERE growth_pct IS NOT NULL
) t
WHERE rank <= 10
