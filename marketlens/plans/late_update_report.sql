-- Updates, repeated deliveries, late arrivals and largest lag per source and status.
SELECT source, order_status, count(DISTINCT update_id) AS updates,
       count(*) - count(DISTINCT update_id) AS redelivered_rows,
       count(DISTINCT update_id) FILTER (WHERE epoch_us(received_at) - epoch_us(status_time) > 3600000000) AS late_updates,
       max(epoch_us(received_at) - epoch_us(status_time)) / 1000000.0 AS max_lag_seconds
FROM order_status_updates GROUP BY 1, 2
