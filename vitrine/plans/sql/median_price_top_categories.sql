-- Median item price in the ten translated categories with the most item rows.
WITH ti AS (
  SELECT i.*, c.product_category_name_english AS category FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  JOIN category_names c ON c.product_category_name = p.product_category_name),
top AS (SELECT category, count(*) AS items FROM ti GROUP BY category ORDER BY items DESC, category LIMIT 10)
SELECT t.category, t.items::BIGINT AS items, quantile_cont(ti.price::DOUBLE, 0.5) AS median_price
FROM top t JOIN ti ON ti.category = t.category GROUP BY t.category, t.items
