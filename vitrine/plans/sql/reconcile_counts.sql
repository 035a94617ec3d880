-- Order counts per status: order table (ids in the feed) against the feed's latest non-delete changes.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
latest AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1),
s AS (SELECT order_status AS status, count(*) AS n FROM o WHERE order_id IN (SELECT order_id FROM order_changes) GROUP BY 1),
t AS (SELECT order_status AS status, count(*) AS n FROM latest WHERE upper(operation) <> 'DELETE' GROUP BY 1)
SELECT coalesce(s.status, t.status) AS status, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(t.n, 0)::BIGINT AS target_count,
       abs(coalesce(s.n, 0) - coalesce(t.n, 0))::BIGINT AS difference, coalesce(s.n, 0) = coalesce(t.n, 0) AS matches
FROM s FULL OUTER JOIN t ON s.status IS NOT DISTINCT FROM t.status
