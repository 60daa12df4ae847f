-- Orders not shipped or cancelled by their earliest shipping limit, as of the latest arrival in the feed.
WITH l AS (SELECT order_id, min(shipping_limit_date) AS ship_by FROM order_items GROUP BY 1),
u AS (
  SELECT order_id, min(status_time) FILTER (WHERE order_status = 'shipped') AS shipped_at,
         min(status_time) FILTER (WHERE order_status = 'canceled') AS canceled_at
  FROM order_status_updates WHERE status_time IS NOT NULL GROUP BY 1
)
SELECT order_id, ship_by, shipped_at, (epoch_us(shipped_at) - epoch_us(ship_by)) / 3600000000.0 AS hours_overdue
FROM u JOIN l USING (order_id)
WHERE ship_by < (SELECT max(received_at) FROM order_status_updates)
  AND coalesce(shipped_at > ship_by, true) AND coalesce(canceled_at > ship_by, true)
