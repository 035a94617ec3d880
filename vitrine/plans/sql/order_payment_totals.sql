-- The 100 delivered orders since June 2018 with the highest total paid.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT o.order_id, c.customer_state, sum(p.payment_value)::DECIMAL(18,2) AS total_paid
FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN p ON p.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp >= TIMESTAMP '2018-06-01'
GROUP BY o.order_id, c.customer_state ORDER BY total_paid DESC, o.order_id LIMIT 100
