-- One row per person with the cleaned address of the account that bought last.
WITH t AS (
  SELECT customer_unique_id, customer_id,
    nullif(regexp_replace(customer_zip_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS zip,
    nfc_normalize(lower(nullif(regexp_replace(customer_city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''))) AS city,
    nfc_normalize(upper(nullif(regexp_replace(customer_state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''))) AS state
  FROM customers WHERE customer_unique_id IS NOT NULL
), a AS (SELECT * REPLACE (CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip) FROM t),
l AS (SELECT customer_id, max(order_purchase_timestamp) AS last FROM market_orders GROUP BY 1),
r AS (
  SELECT a.*, row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY last DESC NULLS LAST, a.customer_id DESC, state DESC NULLS LAST,
      city DESC NULLS LAST, zip DESC NULLS LAST) AS place
  FROM a LEFT JOIN l ON l.customer_id = a.customer_id
), o AS (
  SELECT a.customer_unique_id, count(DISTINCT a.customer_id) AS accounts, count(DISTINCT m.order_id) AS total_orders,
    min(m.order_purchase_timestamp) AS first_purchase, max(m.order_purchase_timestamp) AS last_purchase
  FROM a LEFT JOIN market_orders m ON m.customer_id = a.customer_id GROUP BY 1
)
SELECT customer_unique_id, r.zip AS customer_zip_code, r.city AS customer_city, r.state AS customer_state, accounts, total_orders,
  first_purchase, last_purchase
FROM r JOIN o USING (customer_unique_id) WHERE place = 1
