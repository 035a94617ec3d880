-- Orders neither delivered nor canceled.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1)
SELECT order_id, order_status, order_purchase_timestamp FROM o WHERE order_status NOT IN ('delivered', 'canceled')
