-- Per order: versions, the widest observation interval of a version, the source-clock span, and whether some
-- version's first source time lies strictly inside another version's source interval (A -> B -> A).
WITH obs AS (
  SELECT payload::JSON AS j, extracted_at FROM order_payloads WHERE json_valid(payload)
), sightings AS (
  SELECT j->>'$.id' AS order_id, j->>'$.name' AS a, j->>'$.customer.id' AS b,
         try_cast(j->>'$.createdAt' AS TIMESTAMPTZ) AS c, try_cast(j->>'$.processedAt' AS TIMESTAMPTZ) AS d,
         try_cast(j->>'$.cancelledAt' AS TIMESTAMPTZ) AS e, try_cast(j->>'$.closedAt' AS TIMESTAMPTZ) AS f,
         j->>'$.displayFinancialStatus' AS g, j->>'$.displayFulfillmentStatus' AS h, j->>'$.currencyCode' AS i,
         try_cast(j->>'$.originalTotalPriceSet.shopMoney.amount' AS DECIMAL(18,2)) AS k,
         try_cast(j->>'$.currentTotalPriceSet.shopMoney.amount' AS DECIMAL(18,2)) AS l,
         try_cast(j->>'$.currentTotalDiscountsSet.shopMoney.amount' AS DECIMAL(18,2)) AS m,
         try_cast(j->>'$.totalRefundedSet.shopMoney.amount' AS DECIMAL(18,2)) AS n,
         try_cast(j->>'$.updatedAt' AS TIMESTAMPTZ) AS clock, extracted_at
  FROM obs
  WHERE j->>'$.id' IS NOT NULL AND try_cast(j->>'$.updatedAt' AS TIMESTAMPTZ) IS NOT NULL
), versions AS (
  SELECT order_id, min(clock) AS fs, max(clock) AS ls, min(extracted_at) AS fo, max(extracted_at) AS lo
  FROM sightings GROUP BY order_id, a, b, c, d, e, f, g, h, i, k, l, m, n
), flagged AS (
  SELECT v.*, EXISTS (SELECT 1 FROM versions w WHERE w.order_id = v.order_id AND w.fs < v.fs AND v.fs < w.ls)
           AS returns
  FROM versions v
)
SELECT order_id, count(*) AS version_count,
       max(epoch_us(lo) - epoch_us(fo)) / 3600000000.0 AS observation_span_hours,
       (epoch_us(max(ls)) - epoch_us(min(fs))) / 3600000000.0 AS source_span_hours,
       bool_or(returns) AS returned
FROM flagged
GROUP BY order_id
