-- The twenty translated categories with the most item rows.
WITH ti AS (
  SELECT i.*, c.product_category_name_english AS category FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  JOIN category_names c ON c.product_category_name = p.product_category_name)
SELECT category, count(*)::BIGINT AS items FROM ti GROUP BY category ORDER BY items DESC, category LIMIT 20
