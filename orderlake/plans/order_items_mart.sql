-- Current line items joined to their current order, with the discount re-summed per (line, currency) from the
-- current discount allocations; net sales before reversal = gross - discount.
WITH obs AS (
  SELECT payload::JSON AS j, extracted_at FROM order_payloads WHERE json_valid(payload)
), usable AS (
  SELECT j, extracted_at, try_cast(j->>'$.updatedAt' AS TIMESTAMPTZ) AS source_clock
  FROM obs
  WHERE j->>'$.id' IS NOT NULL AND try_cast(j->>'$.updatedAt' AS TIMESTAMPTZ) IS NOT NULL
), order_sightings AS (
  SELECT j->>'$.id' AS order_id, j->>'$.name' AS order_name, j->>'$.customer.id' AS store_id,
         try_cast(j->>'$.createdAt' AS TIMESTAMPTZ) AS created_at,
         try_cast(j->>'$.processedAt' AS TIMESTAMPTZ) AS processed_at,
         try_cast(j->>'$.cancelledAt' AS TIMESTAMPTZ) AS cancelled_at,
         try_cast(j->>'$.closedAt' AS TIMESTAMPTZ) AS closed_at,
         j->>'$.displayFinancialStatus' AS fs, j->>'$.displayFulfillmentStatus' AS ffs, j->>'$.currencyCode' AS cc,
         j->>'$.originalTotalPriceSet.shopMoney.amount' AS a1, j->>'$.currentTotalPriceSet.shopMoney.amount' AS a2,
         j->>'$.currentTotalDiscountsSet.shopMoney.amount' AS a3, j->>'$.totalRefundedSet.shopMoney.amount' AS a4,
         source_clock, extracted_at
  FROM usable
), orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_clock DESC, last_seen DESC) AS rn
    FROM (SELECT order_id, order_name, store_id, created_at, processed_at, cancelled_at, closed_at, fs, ffs, cc,
                 a1, a2, a3, a4, max(source_clock) AS last_clock, max(extracted_at) AS last_seen
          FROM order_sightings GROUP BY ALL) v
  ) r WHERE rn = 1
), line_nodes AS (
  SELECT u.j->>'$.id' AS order_id, unnest(from_json(u.j->'$.lineItems.nodes', '["JSON"]')) AS li,
         u.source_clock, u.extracted_at
  FROM usable u
), line_sightings AS (
  SELECT li->>'$.id' AS line_item_id, order_id, li->>'$.product.id' AS item_id, li->>'$.variant.id' AS variant_id,
         li->>'$.sku' AS sku, li->>'$.title' AS item_title,
         try_cast(li->>'$.quantity' AS BIGINT) AS quantity, try_cast(li->>'$.currentQuantity' AS BIGINT) AS current_quantity,
         try_cast(li->>'$.refundableQuantity' AS BIGINT) AS refundable_quantity,
         try_cast(li->>'$.unfulfilledQuantity' AS BIGINT) AS unfulfilled_quantity,
         try_cast(li->>'$.originalUnitPriceSet.shopMoney.amount' AS DECIMAL(18,2)) AS original_unit_price,
         try_cast(li->>'$.originalTotalSet.shopMoney.amount' AS DECIMAL(18,2)) AS original_total_amount,
         try_cast(li->>'$.totalDiscountSet.shopMoney.amount' AS DECIMAL(18,2)) AS source_line_discount_amount,
         li->>'$.originalTotalSet.shopMoney.currencyCode' AS currency_code, source_clock, extracted_at
  FROM line_nodes
), lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY last_clock DESC, last_seen DESC) AS rn
    FROM (SELECT line_item_id, order_id, item_id, variant_id, sku, item_title, quantity, current_quantity,
                 refundable_quantity, unfulfilled_quantity, original_unit_price, original_total_amount,
                 source_line_discount_amount, currency_code, max(source_clock) AS last_clock, max(extracted_at) AS last_seen
          FROM line_sightings GROUP BY ALL) v
  ) r WHERE rn = 1
), alloc_nodes AS (
  SELECT order_id, li->>'$.id' AS line_item_id,
         unnest(from_json(li->'$.discountAllocations', '["JSON"]')) AS da, source_clock, extracted_at
  FROM line_nodes
), alloc_sightings AS (
  SELECT line_item_id, try_cast(da->>'$.discountApplication.index' AS INTEGER) AS idx, order_id,
         da->>'$.discountApplication.__typename' AS t1, da->>'$.discountApplication.allocationMethod' AS t2,
         da->>'$.discountApplication.targetSelection' AS t3, da->>'$.discountApplication.targetType' AS t4,
         try_cast(da->>'$.allocatedAmountSet.shopMoney.amount' AS DECIMAL(18,2)) AS allocated_amount,
         da->>'$.allocatedAmountSet.shopMoney.currencyCode' AS currency_code, source_clock, extracted_at
  FROM alloc_nodes
  WHERE da IS NOT NULL AND json_type(da) = 'OBJECT'
), allocations AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_item_id, idx ORDER BY last_clock DESC, last_seen DESC) AS rn
    FROM (SELECT line_item_id, idx, order_id, t1, t2, t3, t4, allocated_amount, currency_code,
                 max(source_clock) AS last_clock, max(extracted_at) AS last_seen
          FROM alloc_sightings GROUP BY ALL) v
  ) r WHERE rn = 1
), discounts AS (
  SELECT line_item_id, currency_code, sum(allocated_amount) AS discount_amount, max(last_clock) AS d_clock,
         max(last_seen) AS d_seen
  FROM allocations GROUP BY line_item_id, currency_code
)
SELECT l.line_item_id, l.order_id, o.store_id, l.item_id, l.variant_id, l.sku, trim(l.item_title) AS item_title,
       o.created_at AS order_time, l.quantity AS ordered_quantity, l.current_quantity, l.refundable_quantity,
       l.unfulfilled_quantity, l.original_unit_price, l.original_total_amount AS gross_sales_amount,
       coalesce(d.discount_amount, 0)::DECIMAL(18,2) AS discount_amount,
       (l.original_total_amount - coalesce(d.discount_amount, 0))::DECIMAL(18,2) AS sales_before_reversal_amount,
       l.currency_code,
       greatest(l.last_clock, o.last_clock, coalesce(d.d_clock, l.last_clock)) AS source_updated_at,
       greatest(l.last_seen, o.last_seen, coalesce(d.d_seen, l.last_seen)) AS source_extracted_at
FROM lines l
JOIN orders o ON o.order_id = l.order_id
LEFT JOIN discounts d ON d.line_item_id = l.line_item_id AND d.currency_code = l.currency_code
