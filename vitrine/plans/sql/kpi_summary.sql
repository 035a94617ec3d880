-- One-row business summary over the raw tables.
WITH d AS (
  SELECT floor(epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400000000.0) AS dd,
         floor(epoch_us(order_estimated_delivery_date - order_purchase_timestamp) / 86400000000.0) AS ed
  FROM order_headers WHERE order_status = 'delivered')
SELECT (SELECT sum(payment_value) FROM order_payments)::DECIMAL(18,2) AS revenue,
       (SELECT count(DISTINCT order_id) FROM order_headers)::BIGINT AS orders,
       (SELECT count(DISTINCT customer_unique_id) FROM customers)::BIGINT AS customers,
       (SELECT count(DISTINCT seller_id) FROM sellers)::BIGINT AS sellers,
       (SELECT count(DISTINCT product_id) FROM products)::BIGINT AS products,
       (SELECT avg(review_score::DOUBLE) FROM order_reviews) AS avg_review,
       (SELECT sum(payment_value)::DOUBLE / count(DISTINCT order_id) FROM order_payments) AS avg_order_value,
       (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE dd - ed <= 0) / count(*) END FROM d) AS on_time_rate
