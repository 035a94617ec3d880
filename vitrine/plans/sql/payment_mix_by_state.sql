-- Payments per customer state and type for delivered orders of 2017 and 2018.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT c.customer_state, p.payment_type, count(*)::BIGINT AS payments,
       MEAN_HALF_UP[sum(p.payment_value) | count(*) | 2]::DECIMAL(10,2) AS avg_value,
       MEAN_HALF_UP[sum(p.payment_installments) | count(*) | 2]::DECIMAL(10,2) AS avg_installments
FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN p ON p.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp >= TIMESTAMP '2017-01-01'
  AND o.order_purchase_timestamp < TIMESTAMP '2019-01-01'
GROUP BY c.customer_state, p.payment_type
