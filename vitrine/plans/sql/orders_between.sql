-- The 500 earliest orders purchased in an inclusive 2018 range.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1)
SELECT order_id, order_status, order_purchase_timestamp FROM o
WHERE order_purchase_timestamp BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2018-12-31'
ORDER BY order_purchase_timestamp, order_id LIMIT 500
