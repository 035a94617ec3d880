-- Primary and unique key values occurring more than once (keys with a null part never collide).
SELECT 'customers' AS table_name, 'customer_id' AS key_name, customer_id AS key_value, count(*)::BIGINT AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'customers', 'customer_unique_id', customer_unique_id, count(*) FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'sellers', 'seller_id', seller_id, count(*) FROM sellers WHERE seller_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', product_id, count(*) FROM products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'order_headers', 'order_id,order_purchase_timestamp',
  order_id || '|' || strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN microsecond(order_purchase_timestamp) % 1000000 <> 0 THEN '.' || lpad((microsecond(order_purchase_timestamp) % 1000000)::VARCHAR, 6, '0') ELSE '' END,
  count(*) FROM order_headers WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY order_id, order_purchase_timestamp HAVING count(*) > 1
UNION ALL SELECT 'order_items', 'order_id,order_item_id', order_id || '|' || order_item_id::VARCHAR, count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL SELECT 'order_payments', 'order_id,payment_sequential', order_id || '|' || payment_sequential::VARCHAR, count(*) FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL SELECT 'order_reviews', 'review_id', review_id, count(*) FROM order_reviews WHERE review_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'promotions', 'promotion_id', promotion_id, count(*) FROM promotions WHERE promotion_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
