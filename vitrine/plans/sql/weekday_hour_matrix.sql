-- Zero-filled weekday by hour order counts.
SELECT d.v::INT AS weekday, h.v::INT AS hour, count(o.order_id)::BIGINT AS orders
FROM range(7) d(v) CROSS JOIN range(24) h(v)
LEFT JOIN order_headers o ON isodow(o.order_purchase_timestamp) - 1 = d.v AND hour(o.order_purchase_timestamp) = h.v
GROUP BY d.v, h.v
