-- Order rows per weekday (Monday = 0) and per hour, zero-filled.
SELECT 'weekday' AS dimension, d.v::INT AS value, count(o.order_id)::BIGINT AS orders
FROM range(7) d(v) LEFT JOIN order_headers o ON isodow(o.order_purchase_timestamp) - 1 = d.v GROUP BY d.v
UNION ALL
SELECT 'hour', h.v::INT, count(o.order_id)::BIGINT
FROM range(24) h(v) LEFT JOIN order_headers o ON hour(o.order_purchase_timestamp) = h.v GROUP BY h.v
