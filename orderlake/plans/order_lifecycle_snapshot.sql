-- Accumulating lifecycle snapshot: one row per current order with milestone times from its current
-- transactions, refunds, fulfillments and tracking events (each aggregated to order grain before the join).
WITH usable AS (
  SELECT payload::JSON AS j, extracted_at, try_cast(payload::JSON->>'$.updatedAt' AS TIMESTAMPTZ) AS order_clock
  FROM order_payloads
  WHERE json_valid(payload) AND payload::JSON->>'$.id' IS NOT NULL
    AND try_cast(payload::JSON->>'$.updatedAt' AS TIMESTAMPTZ) IS NOT NULL
), orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY clock DESC, seen DESC) AS rn FROM (
      SELECT j->>'$.id' AS order_id, j->>'$.name' AS n1, j->>'$.customer.id' AS store_id,
             try_cast(j->>'$.createdAt' AS TIMESTAMPTZ) AS order_time,
             try_cast(j->>'$.processedAt' AS TIMESTAMPTZ) AS processed_at,
             try_cast(j->>'$.cancelledAt' AS TIMESTAMPTZ) AS cancelled_at,
             try_cast(j->>'$.closedAt' AS TIMESTAMPTZ) AS closed_at,
             j->>'$.displayFinancialStatus' AS n2, j->>'$.displayFulfillmentStatus' AS n3, j->>'$.currencyCode' AS n4,
             j->>'$.originalTotalPriceSet.shopMoney.amount' AS n5, j->>'$.currentTotalPriceSet.shopMoney.amount' AS n6,
             j->>'$.currentTotalDiscountsSet.shopMoney.amount' AS n7, j->>'$.totalRefundedSet.shopMoney.amount' AS n8,
             max(order_clock) AS clock, max(extracted_at) AS seen
      FROM usable GROUP BY ALL) v) r WHERE rn = 1
), tx_nodes AS (
  SELECT j->>'$.id' AS order_id, unnest(from_json(j->'$.transactions', '["JSON"]')) AS t, order_clock, extracted_at
  FROM usable
), tx AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY clock DESC, seen DESC) AS rn FROM (
      SELECT t->>'$.id' AS transaction_id, order_id, t->>'$.parentTransaction.id' AS p, upper(t->>'$.kind') AS kind,
             upper(t->>'$.status') AS status, t->>'$.gateway' AS g,
             try_cast(t->>'$.createdAt' AS TIMESTAMPTZ) AS created_at,
             try_cast(t->>'$.processedAt' AS TIMESTAMPTZ) AS processed_at,
             t->>'$.amountSet.shopMoney.amount' AS a, t->>'$.amountSet.shopMoney.currencyCode' AS c,
             try_cast(t->>'$.test' AS BOOLEAN) AS is_test, t->>'$.errorCode' AS e,
             max(order_clock) AS clock, max(extracted_at) AS seen
      FROM tx_nodes WHERE json_type(t) = 'OBJECT' GROUP BY ALL) v) r WHERE rn = 1
), refund_nodes AS (
  SELECT j->>'$.id' AS order_id, unnest(from_json(j->'$.refunds', '["JSON"]')) AS f, extracted_at FROM usable
), refunds AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY refund_id ORDER BY clock DESC NULLS LAST, seen DESC) AS rn FROM (
      SELECT f->>'$.id' AS refund_id, order_id, try_cast(f->>'$.createdAt' AS TIMESTAMPTZ) AS created_at,
             try_cast(f->>'$.processedAt' AS TIMESTAMPTZ) AS processed_at,
             f->>'$.totalRefundedSet.shopMoney.amount' AS a, f->>'$.totalRefundedSet.shopMoney.currencyCode' AS c,
             max(try_cast(f->>'$.updatedAt' AS TIMESTAMPTZ)) AS clock, max(extracted_at) AS seen
      FROM refund_nodes WHERE json_type(f) = 'OBJECT' GROUP BY ALL) v) r WHERE rn = 1
), ful_nodes AS (
  SELECT j->>'$.id' AS order_id, unnest(from_json(j->'$.fulfillments', '["JSON"]')) AS f, extracted_at FROM usable
), fulfillments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fulfillment_id ORDER BY clock DESC NULLS LAST, seen DESC) AS rn FROM (
      SELECT f->>'$.id' AS fulfillment_id, order_id, f->>'$.name' AS n1, upper(f->>'$.status') AS n2,
             upper(f->>'$.displayStatus') AS n3, try_cast(f->>'$.createdAt' AS TIMESTAMPTZ) AS created_at,
             try_cast(f->>'$.inTransitAt' AS TIMESTAMPTZ) AS in_transit_at,
             try_cast(f->>'$.deliveredAt' AS TIMESTAMPTZ) AS delivered_at,
             try_cast(f->>'$.estimatedDeliveryAt' AS TIMESTAMPTZ) AS n4, f->>'$.location.id' AS n5,
             f->>'$.location.name' AS n6, f->>'$.totalQuantity' AS n7, f->>'$.requiresShipping' AS n8,
             max(try_cast(f->>'$.updatedAt' AS TIMESTAMPTZ)) AS clock, max(extracted_at) AS seen
      FROM ful_nodes WHERE json_type(f) = 'OBJECT' GROUP BY ALL) v) r WHERE rn = 1
), event_nodes AS (
  SELECT order_id, f->>'$.id' AS fulfillment_id, try_cast(f->>'$.updatedAt' AS TIMESTAMPTZ) AS fclock, extracted_at,
         unnest(from_json(f->'$.events.nodes', '["JSON"]')) AS e
  FROM ful_nodes WHERE json_type(f) = 'OBJECT'
), events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY clock DESC NULLS LAST, seen DESC) AS rn FROM (
      SELECT e->>'$.id' AS event_id, fulfillment_id, order_id, upper(e->>'$.status') AS event_status,
             try_cast(e->>'$.createdAt' AS TIMESTAMPTZ) AS n1, try_cast(e->>'$.happenedAt' AS TIMESTAMPTZ) AS event_time,
             e->>'$.estimatedDeliveryAt' AS n2, e->>'$.message' AS n3, e->>'$.city' AS n4, e->>'$.province' AS n5,
             e->>'$.country' AS n6, e->>'$.zip' AS n7, e->>'$.latitude' AS n8, e->>'$.longitude' AS n9,
             max(fclock) AS clock, max(extracted_at) AS seen
      FROM event_nodes GROUP BY ALL) v) r WHERE rn = 1
), pay AS (
  SELECT order_id,
         min(coalesce(processed_at, created_at)) FILTER (WHERE ok AND kind IN ('AUTHORIZATION', 'EMV_AUTHORIZATION'))
           AS first_authorized_at,
         min(coalesce(processed_at, created_at)) FILTER (WHERE ok AND kind IN ('CAPTURE', 'SALE')) AS first_paid_at,
         count(*) FILTER (WHERE ok AND kind IN ('CAPTURE', 'SALE')) AS successful_collection_count,
         max(clock) AS p_clock
  FROM (SELECT *, status = 'SUCCESS' AND (is_test IS NULL OR NOT is_test) AS ok FROM tx) x GROUP BY order_id
), ref AS (
  SELECT order_id, min(coalesce(processed_at, created_at)) AS first_refund_at, count(*) AS refund_count,
         max(clock) AS r_clock
  FROM refunds GROUP BY order_id
), ful AS (
  SELECT order_id, min(created_at) AS first_fulfillment_at, min(in_transit_at) AS f_in_transit,
         min(delivered_at) AS f_delivered, max(delivered_at) AS latest_delivered_at, count(*) AS fulfillment_count,
         count(delivered_at) AS delivered_fulfillment_count, max(clock) AS f_clock
  FROM fulfillments GROUP BY order_id
), ev AS (
  SELECT order_id, min(event_time) FILTER (WHERE event_status = 'IN_TRANSIT') AS e_in_transit,
         min(event_time) FILTER (WHERE event_status = 'DELIVERED') AS e_delivered, max(clock) AS e_clock
  FROM events GROUP BY order_id
), joined AS (
  SELECT o.order_id, o.store_id, o.order_time, o.cancelled_at, o.closed_at, o.clock AS o_clock, p.*, r.*, f.*, e.*,
         CASE WHEN f.f_in_transit IS NULL THEN e.e_in_transit WHEN e.e_in_transit IS NULL THEN f.f_in_transit
              ELSE least(f.f_in_transit, e.e_in_transit) END AS first_in_transit_at,
         CASE WHEN f.f_delivered IS NULL THEN e.e_delivered WHEN e.e_delivered IS NULL THEN f.f_delivered
              ELSE least(f.f_delivered, e.e_delivered) END AS first_delivered_at
  FROM orders o
  LEFT JOIN pay p ON p.order_id = o.order_id LEFT JOIN ref r ON r.order_id = o.order_id
  LEFT JOIN ful f ON f.order_id = o.order_id LEFT JOIN ev e ON e.order_id = o.order_id
)
SELECT order_id, store_id, order_time, first_authorized_at, first_paid_at, first_refund_at, first_fulfillment_at,
       first_in_transit_at, first_delivered_at, latest_delivered_at, cancelled_at, closed_at,
       coalesce(successful_collection_count, 0)::BIGINT AS successful_collection_count,
       coalesce(refund_count, 0)::BIGINT AS refund_count, coalesce(fulfillment_count, 0)::BIGINT AS fulfillment_count,
       coalesce(delivered_fulfillment_count, 0)::BIGINT AS delivered_fulfillment_count,
       (first_paid_at IS NOT NULL)::INTEGER AS paid_flag, (first_refund_at IS NOT NULL)::INTEGER AS refunded_flag,
       (first_fulfillment_at IS NOT NULL)::INTEGER AS fulfillment_started_flag,
       (first_in_transit_at IS NOT NULL)::INTEGER AS shipped_flag,
       (first_delivered_at IS NOT NULL)::INTEGER AS delivered_flag,
       (cancelled_at IS NOT NULL)::INTEGER AS cancelled_flag, (closed_at IS NOT NULL)::INTEGER AS closed_flag,
       CASE WHEN first_paid_at >= order_time THEN (epoch_us(first_paid_at) - epoch_us(order_time)) / 60000000.0 END
         AS time_to_pay_minutes,
       CASE WHEN first_in_transit_at >= order_time
            THEN (epoch_us(first_in_transit_at) - epoch_us(order_time)) / 60000000.0 END AS time_to_ship_minutes,
       CASE WHEN first_delivered_at >= order_time
            THEN (epoch_us(first_delivered_at) - epoch_us(order_time)) / 60000000.0 END AS time_to_first_delivery_minutes,
       greatest(o_clock, coalesce(p_clock, o_clock), coalesce(r_clock, o_clock), coalesce(f_clock, o_clock),
                coalesce(e_clock, o_clock)) AS source_updated_at
FROM joined
