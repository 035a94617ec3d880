-- Rows read, added, loaded and rejected per curated table of the whole load.
WITH zips AS (SELECT geolocation_zip_code_prefix AS zip FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34),
qc AS (SELECT * FROM customers WHERE customer_zip_code_prefix IN (SELECT zip FROM zips)),
lo AS (SELECT DISTINCT order_id FROM order_headers
       WHERE customer_id IN (SELECT customer_id FROM qc)
         AND order_status IN ('delivered','shipped','canceled','approved','processing','unavailable','invoiced','created')),
li AS (SELECT DISTINCT order_id, order_item_id FROM order_items
       WHERE order_id IN (SELECT order_id FROM lo) AND product_id IN (SELECT product_id FROM products)
         AND seller_id IN (SELECT seller_id FROM sellers) AND order_item_id > 0 AND price >= 0 AND freight_value >= 0),
lp AS (SELECT DISTINCT order_id, payment_sequential FROM order_payments
       WHERE order_id IN (SELECT order_id FROM lo) AND payment_sequential >= 1 AND payment_installments >= 1 AND payment_value > 0
         AND payment_type IN ('credit_card','debit_card','boleto','voucher','not_defined')),
added AS (SELECT count(DISTINCT product_category_name) AS n FROM products
          WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names)),
c(table_name, rows_read, rows_added, rows_loaded) AS (
  SELECT 'geolocation', (SELECT count(*) FROM geo_points), 0, (SELECT count(*) FROM zips)
  UNION ALL SELECT 'product_category_name_translation', (SELECT count(*) FROM category_names), (SELECT n FROM added),
                   (SELECT count(*) FROM category_names) + (SELECT n FROM added)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), 0, (SELECT count(DISTINCT customer_unique_id) FROM qc)
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), 0, (SELECT count(*) FROM sellers)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), 0, (SELECT count(*) FROM products)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM order_headers), 0, (SELECT count(*) FROM lo)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), 0, (SELECT count(*) FROM li)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), 0, (SELECT count(*) FROM lp)
  UNION ALL SELECT 'reviews', (SELECT count(*) FROM order_reviews), 0, (SELECT count(DISTINCT review_id) FROM order_reviews))
SELECT table_name, rows_read::BIGINT AS rows_read, rows_added::BIGINT AS rows_added, rows_loaded::BIGINT AS rows_loaded,
       (rows_read + rows_added - rows_loaded)::BIGINT AS rows_rejected FROM c
