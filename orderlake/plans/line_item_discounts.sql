-- Discount per (line item, currency) over the current discount allocations (currencies never mixed).
WITH usable AS (
  SELECT payload::JSON AS j, extracted_at, try_cast(payload::JSON->>'$.updatedAt' AS TIMESTAMPTZ) AS source_clock
  FROM order_payloads
  WHERE json_valid(payload) AND payload::JSON->>'$.id' IS NOT NULL
    AND try_cast(payload::JSON->>'$.updatedAt' AS TIMESTAMPTZ) IS NOT NULL
), line_nodes AS (
  SELECT j->>'$.id' AS order_id, unnest(from_json(j->'$.lineItems.nodes', '["JSON"]')) AS li, source_clock, extracted_at
  FROM usable
), alloc_nodes AS (
  SELECT order_id, li->>'$.id' AS line_item_id, unnest(from_json(li->'$.discountAllocations', '["JSON"]')) AS da,
         source_clock, extracted_at
  FROM line_nodes
), versions AS (
  SELECT line_item_id, try_cast(da->>'$.discountApplication.index' AS INTEGER) AS idx, order_id,
         da->>'$.discountApplication.__typename' AS t1, da->>'$.discountApplication.allocationMethod' AS t2,
         da->>'$.discountApplication.targetSelection' AS t3, da->>'$.discountApplication.targetType' AS t4,
         try_cast(da->>'$.allocatedAmountSet.shopMoney.amount' AS DECIMAL(18, 2)) AS allocated_amount,
         da->>'$.allocatedAmountSet.shopMoney.currencyCode' AS currency_code,
         max(source_clock) AS clock, max(extracted_at) AS seen
  FROM alloc_nodes WHERE da IS NOT NULL AND json_type(da) = 'OBJECT' GROUP BY ALL
), current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id, idx ORDER BY clock DESC, seen DESC) AS rn
                 FROM versions) r WHERE rn = 1
)
SELECT line_item_id, currency_code, max(order_id) AS order_id, sum(allocated_amount)::DECIMAL(18, 2) AS discount_amount,
       count(*) AS allocation_count, max(clock) AS source_updated_at, max(seen) AS extracted_at
FROM current GROUP BY line_item_id, currency_code
