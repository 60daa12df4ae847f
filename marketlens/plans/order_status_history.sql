-- Periods of equal status per order, from the first update of each to the first of the next.
WITH u AS (SELECT DISTINCT update_id, order_id, order_status, status_time FROM order_status_updates WHERE status_time IS NOT NULL),
s AS (
  SELECT *, lag(order_status) OVER w AS before, row_number() OVER w AS place FROM u
  WINDOW w AS (PARTITION BY order_id ORDER BY status_time, update_id)
), p AS (SELECT * FROM s WHERE place = 1 OR before IS DISTINCT FROM order_status)
SELECT order_id, row_number() OVER w AS period_no, order_status, status_time AS valid_from,
       lead(status_time) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM p WINDOW w AS (PARTITION BY order_id ORDER BY place)
