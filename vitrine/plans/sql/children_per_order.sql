-- Orders by number of item rows and of payment rows.
SELECT 'items' AS child, n::BIGINT AS rows_per_order, count(*)::BIGINT AS orders
FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) GROUP BY n
UNION ALL
SELECT 'payments', n::BIGINT, count(*)::BIGINT
FROM (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id) GROUP BY n
