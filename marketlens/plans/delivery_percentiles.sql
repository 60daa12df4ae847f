-- Mean, interpolated median and 90th percentile of delivery days, with the late share.
WITH d AS (
  SELECT CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS HUGEINT) AS us,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM market_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL
), r AS (SELECT us, row_number() OVER (ORDER BY us) - 1 AS rk FROM d),
g AS (
  SELECT CAST(sum(us) AS HUGEINT) AS s, count(*) FILTER (WHERE late) AS late_deliveries, count(*) AS total_delivered
  FROM d
), p AS (
  SELECT g.*,
         CAST((total_delivered - 1) * 5 // 10 AS BIGINT) AS m_lo, CAST((total_delivered - 1) * 5 % 10 AS BIGINT) AS m_f,
         CAST((total_delivered - 1) * 9 // 10 AS BIGINT) AS q_lo, CAST((total_delivered - 1) * 9 % 10 AS BIGINT) AS q_f
  FROM g
), v AS (
  SELECT p.*,
    (SELECT us FROM r WHERE rk = m_lo) AS m_a, (SELECT us FROM r WHERE rk = m_lo + (m_f > 0)::INT) AS m_b,
    (SELECT us FROM r WHERE rk = q_lo) AS q_a, (SELECT us FROM r WHERE rk = q_lo + (q_f > 0)::INT) AS q_b
  FROM p
), x AS (
  SELECT v.*, m_a * 10 + m_f * (m_b - m_a) AS m10, q_a * 10 + q_f * (q_b - q_a) AS q10 FROM v
)
SELECT
  CASE WHEN total_delivered > 0 THEN sign(s) *
    CAST((2 * abs(s) * 10 + total_delivered * 86400000000) // (2 * total_delivered * 86400000000) AS DOUBLE) / 10 END
    AS avg_delivery_days,
  sign(m10) * CAST((2 * abs(m10) * 10 + 864000000000) // (2 * 864000000000) AS DOUBLE) / 10 AS median_delivery_days,
  sign(q10) * CAST((2 * abs(q10) * 10 + 864000000000) // (2 * 864000000000) AS DOUBLE) / 10 AS p90_delivery_days,
  late_deliveries, total_delivered,
  CASE WHEN total_delivered > 0 THEN
    CAST((20000 * CAST(late_deliveries AS HUGEINT) + total_delivered) // (2 * total_delivered) AS DOUBLE) / 100 END
    AS late_delivery_pct
FROM x
