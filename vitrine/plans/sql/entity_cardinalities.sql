-- Distinct orders with children, customers, persons, sellers and products.
SELECT (SELECT count(DISTINCT order_id) FROM order_items)::BIGINT AS orders_with_items,
       (SELECT count(DISTINCT order_id) FROM order_payments)::BIGINT AS orders_with_payments,
       (SELECT count(DISTINCT order_id) FROM order_reviews)::BIGINT AS orders_with_reviews,
       (SELECT count(DISTINCT customer_id) FROM customers)::BIGINT AS customers,
       (SELECT count(DISTINCT customer_unique_id) FROM customers)::BIGINT AS persons,
       (SELECT count(DISTINCT seller_id) FROM sellers)::BIGINT AS sellers,
       (SELECT count(DISTINCT product_id) FROM products)::BIGINT AS products
