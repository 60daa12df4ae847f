-- Late deliveries per customer state, by whether the carrier got them by the latest shipping limit.
WITH r AS (
  SELECT c.customer_state, o.order_delivered_carrier_date AS shipped,
    (SELECT max(shipping_limit_date) FROM order_items i WHERE i.order_id = o.order_id) AS ship_by,
    CAST(epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS a,
    CAST(epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_approved_at) AS HUGEINT) AS h,
    CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date) AS HUGEINT) AS t
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date
), g AS (
  SELECT customer_state, count(*) AS late, count(*) FILTER (WHERE shipped > ship_by) AS shipped_late,
    count(*) FILTER (WHERE shipped <= ship_by) AS shipped_in_time,
    CAST(sum(a) AS HUGEINT) AS sa, count(a) AS na, CAST(sum(h) AS HUGEINT) AS sh, count(h) AS nh,
    CAST(sum(t) AS HUGEINT) AS st, count(t) AS nt
  FROM r GROUP BY 1
)
SELECT customer_state, late, shipped_late, shipped_in_time, late - shipped_late - shipped_in_time AS ship_time_unknown,
  CASE WHEN na > 0 THEN sign(sa) * CAST((20 * abs(sa) + na * 86400000000) // (2 * na * 86400000000) AS DOUBLE) / 10 END AS avg_approval_days,
  CASE WHEN nh > 0 THEN sign(sh) * CAST((20 * abs(sh) + nh * 86400000000) // (2 * nh * 86400000000) AS DOUBLE) / 10 END AS avg_handling_days,
  CASE WHEN nt > 0 THEN sign(st) * CAST((20 * abs(st) + nt * 86400000000) // (2 * nt * 86400000000) AS DOUBLE) / 10 END AS avg_transit_days
FROM g
