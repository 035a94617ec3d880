-- Documents written, source rows, coverage and status mismatches per rebuilt collection.
WITH d AS (SELECT * FROM ({build_orders_summary}) WHERE _id NOT IN (SELECT _id FROM ({validate_documents}))),
o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
s AS (SELECT order_status AS status, count(*) AS n FROM o WHERE order_id IN (SELECT _id FROM d) GROUP BY 1),
t AS (SELECT status, count(*) AS n FROM d GROUP BY 1),
mm AS (SELECT count(*) AS n FROM s FULL OUTER JOIN t ON s.status IS NOT DISTINCT FROM t.status WHERE coalesce(s.n, 0) <> coalesce(t.n, 0))
SELECT 'orders_summary' AS collection, (SELECT count(*) FROM d)::BIGINT AS documents,
       (SELECT count(DISTINCT order_id) FROM order_headers)::BIGINT AS source_rows,
       (SELECT count(*) FROM d) * 100.0 / (SELECT count(DISTINCT order_id) FROM order_headers) AS coverage_pct,
       (SELECT n FROM mm)::BIGINT AS status_mismatches
UNION ALL
SELECT 'products_catalog', count(*), count(DISTINCT product_id), 100.0, NULL FROM products
