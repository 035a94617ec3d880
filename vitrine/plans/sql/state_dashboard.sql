-- Distinct paid orders and total paid in SP since 2018.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT 'SP' AS customer_state, count(DISTINCT o.order_id)::BIGINT AS paid_orders, sum(p.payment_value)::DECIMAL(18,2) AS total_paid
FROM o JOIN customers c ON c.customer_id = o.customer_id AND c.customer_state = 'SP'
JOIN p ON p.order_id = o.order_id WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-01-01'
