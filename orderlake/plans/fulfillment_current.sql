-- Current fulfillments (source clock: fulfillment updatedAt), before joining to orders.
WITH usable AS (
  SELECT payload::JSON AS j, extracted_at FROM order_payloads
  WHERE json_valid(payload) AND payload::JSON->>'$.id' IS NOT NULL
    AND try_cast(payload::JSON->>'$.updatedAt' AS TIMESTAMPTZ) IS NOT NULL
), nodes AS (
  SELECT j->>'$.id' AS order_id, unnest(from_json(j->'$.fulfillments', '["JSON"]')) AS f, extracted_at FROM usable
), versions AS (
  SELECT f->>'$.id' AS fulfillment_id, order_id, f->>'$.name' AS fulfillment_name, f->>'$.status' AS fulfillment_status,
         f->>'$.displayStatus' AS display_status, try_cast(f->>'$.createdAt' AS TIMESTAMPTZ) AS fulfillment_created_at,
         try_cast(f->>'$.inTransitAt' AS TIMESTAMPTZ) AS in_transit_at,
         try_cast(f->>'$.deliveredAt' AS TIMESTAMPTZ) AS delivered_at,
         try_cast(f->>'$.estimatedDeliveryAt' AS TIMESTAMPTZ) AS estimated_delivery_at,
         f->>'$.location.id' AS fulfillment_location_id, f->>'$.location.name' AS fulfillment_location_name,
         try_cast(f->>'$.totalQuantity' AS BIGINT) AS total_quantity,
         try_cast(f->>'$.requiresShipping' AS BOOLEAN) AS requires_shipping,
         max(try_cast(f->>'$.updatedAt' AS TIMESTAMPTZ)) AS clock, max(extracted_at) AS seen
  FROM nodes WHERE json_type(f) = 'OBJECT' GROUP BY ALL
)
SELECT * EXCLUDE (rn, fulfillment_status, display_status), upper(fulfillment_status) AS fulfillment_status,
       upper(display_status) AS display_status
FROM (SELECT *, row_number() OVER (PARTITION BY fulfillment_id ORDER BY clock DESC NULLS LAST, seen DESC) AS rn
      FROM versions) r
WHERE rn = 1
