-- Every order is compared with every midnight: what had happened to it by then?
WITH o AS (
  SELECT order_id, min(order_purchase_timestamp) AS bought, min(order_approved_at) AS approved,
    min(order_delivered_carrier_date) AS shipped, min(order_delivered_customer_date) AS arrived,
    min(order_estimated_delivery_date) AS due
  FROM market_orders GROUP BY 1
  HAVING bought IS NOT NULL AND count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) = 0
    AND (arrived IS NOT NULL OR count(*) FILTER (WHERE order_status = 'delivered') = 0)
), d AS (
  SELECT CAST(unnest(generate_series(CAST(min(bought) AS DATE), CAST(max(bought) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM o
), w AS (
  SELECT d.day, CAST(bought AS DATE) = d.day AS placed, coalesce(arrived < d.day + INTERVAL 1 DAY, false) AS done,
    coalesce(shipped < d.day + INTERVAL 1 DAY, false) AS s, coalesce(approved < d.day + INTERVAL 1 DAY, false) AS a,
    coalesce(due < d.day + INTERVAL 1 DAY, false) AS late
  FROM d LEFT JOIN o ON o.bought < d.day + INTERVAL 1 DAY
)
SELECT day, count(*) FILTER (WHERE placed) AS orders_placed, count(*) FILTER (WHERE NOT done AND NOT s AND NOT a) AS awaiting_approval,
  count(*) FILTER (WHERE NOT done AND NOT s AND a) AS awaiting_carrier, count(*) FILTER (WHERE NOT done AND s) AS in_transit,
  count(*) FILTER (WHERE NOT done AND late) AS overdue
FROM w GROUP BY day
