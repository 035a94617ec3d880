-- Rows, columns, null cells, null percentage and fully repeated rows per raw table.
WITH p AS (
  SELECT 'geo_points' AS table_name, count(*)::BIGINT AS rows, 5 AS columns, coalesce(sum(("geolocation_zip_code_prefix" IS NULL)::INT + ("geolocation_lat" IS NULL)::INT + ("geolocation_lng" IS NULL)::INT + ("geolocation_city" IS NULL)::INT + ("geolocation_state" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_points)) AS d FROM geo_points
  UNION ALL SELECT 'category_names' AS table_name, count(*)::BIGINT AS rows, 3 AS columns, coalesce(sum(("product_category_name" IS NULL)::INT + ("product_category_name_english" IS NULL)::INT + ("specifications" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS d FROM category_names
  UNION ALL SELECT 'customers' AS table_name, count(*)::BIGINT AS rows, 5 AS columns, coalesce(sum(("customer_id" IS NULL)::INT + ("customer_unique_id" IS NULL)::INT + ("customer_zip_code_prefix" IS NULL)::INT + ("customer_city" IS NULL)::INT + ("customer_state" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS d FROM customers
  UNION ALL SELECT 'sellers' AS table_name, count(*)::BIGINT AS rows, 4 AS columns, coalesce(sum(("seller_id" IS NULL)::INT + ("seller_zip_code_prefix" IS NULL)::INT + ("seller_city" IS NULL)::INT + ("seller_state" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS d FROM sellers
  UNION ALL SELECT 'products' AS table_name, count(*)::BIGINT AS rows, 9 AS columns, coalesce(sum(("product_id" IS NULL)::INT + ("product_category_name" IS NULL)::INT + ("product_name_lenght" IS NULL)::INT + ("product_description_lenght" IS NULL)::INT + ("product_photos_qty" IS NULL)::INT + ("product_weight_g" IS NULL)::INT + ("product_length_cm" IS NULL)::INT + ("product_height_cm" IS NULL)::INT + ("product_width_cm" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS d FROM products
  UNION ALL SELECT 'order_headers' AS table_name, count(*)::BIGINT AS rows, 9 AS columns, coalesce(sum(("order_id" IS NULL)::INT + ("customer_id" IS NULL)::INT + ("order_status" IS NULL)::INT + ("order_purchase_timestamp" IS NULL)::INT + ("order_approved_at" IS NULL)::INT + ("order_delivered_carrier_date" IS NULL)::INT + ("order_delivered_customer_date" IS NULL)::INT + ("order_estimated_delivery_date" IS NULL)::INT + ("updated_at" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS d FROM order_headers
  UNION ALL SELECT 'order_items' AS table_name, count(*)::BIGINT AS rows, 7 AS columns, coalesce(sum(("order_id" IS NULL)::INT + ("order_item_id" IS NULL)::INT + ("product_id" IS NULL)::INT + ("seller_id" IS NULL)::INT + ("shipping_limit_date" IS NULL)::INT + ("price" IS NULL)::INT + ("freight_value" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS d FROM order_items
  UNION ALL SELECT 'order_payments' AS table_name, count(*)::BIGINT AS rows, 5 AS columns, coalesce(sum(("order_id" IS NULL)::INT + ("payment_sequential" IS NULL)::INT + ("payment_type" IS NULL)::INT + ("payment_installments" IS NULL)::INT + ("payment_value" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS d FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, count(*)::BIGINT AS rows, 7 AS columns, coalesce(sum(("review_id" IS NULL)::INT + ("order_id" IS NULL)::INT + ("review_score" IS NULL)::INT + ("review_comment_title" IS NULL)::INT + ("review_comment_message" IS NULL)::INT + ("review_creation_date" IS NULL)::INT + ("review_answer_timestamp" IS NULL)::INT), 0)::BIGINT AS null_cells, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS d FROM order_reviews)
SELECT table_name, rows, columns, null_cells, CASE WHEN rows > 0 THEN null_cells * 100.0 / (rows * columns) END AS null_pct, (rows - d)::BIGINT AS duplicate_rows FROM p
