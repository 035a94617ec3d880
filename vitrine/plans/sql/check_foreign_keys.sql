-- Orphan child rows and PASS/FAIL for the six relations between the raw tables.
WITH r AS (
  SELECT 'orders_customers' AS relation, count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) OR customer_id IS NULL) AS n FROM order_headers
  UNION ALL SELECT 'items_orders', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) OR order_id IS NULL) FROM order_items
  UNION ALL SELECT 'items_products', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) OR product_id IS NULL) FROM order_items
  UNION ALL SELECT 'items_sellers', count(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) OR seller_id IS NULL) FROM order_items
  UNION ALL SELECT 'payments_orders', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) OR order_id IS NULL) FROM order_payments
  UNION ALL SELECT 'reviews_orders', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) OR order_id IS NULL) FROM order_reviews)
SELECT relation, n::BIGINT AS orphan_rows, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r
