-- Share of source orders present in the feed-driven document collection.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
latest AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1),
docs AS (SELECT o.order_id FROM o JOIN customers c ON c.customer_id = o.customer_id),
tgt AS (SELECT count(*) AS n FROM latest WHERE upper(operation) <> 'DELETE' AND order_id IN (SELECT order_id FROM docs)),
src AS (SELECT count(DISTINCT order_id) AS n FROM order_headers)
SELECT src.n::BIGINT AS source_total, tgt.n::BIGINT AS target_total, CASE WHEN src.n > 0 THEN tgt.n * 100.0 / src.n END AS coverage_pct
FROM src, tgt
