-- Payment rows and total paid per customer state for orders purchased in 2017.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT c.customer_state, count(*)::BIGINT AS payments, sum(p.payment_value)::DECIMAL(18,2) AS total_paid
FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN p ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-01-01'
GROUP BY c.customer_state
