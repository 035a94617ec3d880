-- Mean fractional delivery days and days ahead of the estimate per customer state.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1)
SELECT c.customer_state, count(*)::BIGINT AS orders,
       avg(epoch_us(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400000000.0) AS avg_delivery_days,
       avg(epoch_us(o.order_estimated_delivery_date - o.order_delivered_customer_date) / 86400000000.0) AS avg_days_ahead
FROM o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
