-- Each FK and CHECK failure of raw item rows counted independently.
SELECT 'missing_order' AS rule, count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers))::BIGINT AS rows FROM order_items
UNION ALL SELECT 'missing_product', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) FROM order_items
UNION ALL SELECT 'missing_seller', count(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers)) FROM order_items
UNION ALL SELECT 'bad_item_id', count(*) FILTER (WHERE order_item_id <= 0) FROM order_items
UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE price < 0) FROM order_items
UNION ALL SELECT 'bad_freight', count(*) FILTER (WHERE freight_value < 0) FROM order_items
