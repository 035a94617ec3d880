-- Outcome of deleting every uncategorised product: items restrict, promotions cascade.
WITH asked AS (SELECT DISTINCT product_id FROM products WHERE product_category_name IS NULL),
refs AS (SELECT product_id, count(*) AS n FROM order_items GROUP BY product_id),
pr AS (SELECT product_id, count(*) AS n FROM promotions GROUP BY product_id)
SELECT a.product_id, CASE WHEN coalesce(r.n, 0) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       coalesce(r.n, 0)::BIGINT AS item_rows,
       (CASE WHEN coalesce(r.n, 0) > 0 THEN 0 ELSE coalesce(p.n, 0) END)::BIGINT AS promotions_removed
FROM asked a LEFT JOIN refs r ON r.product_id = a.product_id LEFT JOIN pr p ON p.product_id = a.product_id
