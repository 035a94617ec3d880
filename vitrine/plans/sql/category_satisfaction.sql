-- Mean review score per translated category over item x review pairs (at least 100 pairs).
WITH ti AS (
  SELECT i.*, c.product_category_name_english AS category FROM order_items i
  JOIN products p ON p.product_id = i.product_id
  JOIN category_names c ON c.product_category_name = p.product_category_name)
SELECT ti.category, count(*)::BIGINT AS pairs, avg(r.review_score::DOUBLE) AS avg_score
FROM ti JOIN order_reviews r ON r.order_id = ti.order_id GROUP BY ti.category HAVING count(*) >= 100
