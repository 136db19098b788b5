-- One-day anomaly check of gross sales for every store region and day (from 7 days after the first order day):
-- the day against the median of the 7 previous days, missing days counting 0.
WITH daily AS (
  SELECT coalesce(s.region, '(null)') AS m, CAST(oi.order_time AS DATE) AS d, sum(oi.gross_sales_amount)::DOUBLE AS v
  FROM order_items_mart oi LEFT JOIN store_dimension s ON s.store_id = oi.store_id
  WHERE oi.order_time IS NOT NULL GROUP BY 1, 2
), bounds AS (
  SELECT CAST(min(order_time) AS DATE) AS lo, CAST(max(order_time) AS DATE) AS hi FROM order_items_mart
), grid AS (
  SELECT m, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT DISTINCT m FROM daily), bounds
), g AS (
  SELECT grid.m, grid.d, coalesce(daily.v, 0.0) AS v FROM grid LEFT JOIN daily USING (m, d)
), lagged AS (
  SELECT m, d, v,
         list_sort([coalesce(lag(v, 1) OVER w, 0.0), coalesce(lag(v, 2) OVER w, 0.0), coalesce(lag(v, 3) OVER w, 0.0),
                    coalesce(lag(v, 4) OVER w, 0.0), coalesce(lag(v, 5) OVER w, 0.0), coalesce(lag(v, 6) OVER w, 0.0),
                    coalesce(lag(v, 7) OVER w, 0.0)])[4] AS base
  FROM g WINDOW w AS (PARTITION BY m ORDER BY d)
), scored AS (
  SELECT m, d, v, base,
         CASE WHEN base = 0 THEN CASE WHEN v = 0 THEN 0.0 END
              ELSE round_even((v - base) / abs(base) * 100.0, 4) END AS rel
  FROM lagged, bounds WHERE d >= lo + 7
)
SELECT m AS store_region, d AS metric_day, v AS current_value, base AS baseline_value, rel AS relative_pct,
       CASE WHEN v - base > 0 THEN 'UP' WHEN v - base < 0 THEN 'DOWN' ELSE 'STABLE' END AS direction,
       CASE WHEN base = 0 THEN CASE WHEN v = 0 THEN 'NORMAL' ELSE 'UNRESOLVED' END
            WHEN abs(rel) >= 35 THEN 'CRITICAL' WHEN abs(rel) >= 20 THEN 'WARNING' ELSE 'NORMAL' END AS state
FROM scored
