-- Counts of merging the feed's latest non-delete statuses into the order table.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1), latest AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1),
b AS (SELECT order_id, order_status, updated_at FROM latest WHERE upper(operation) <> 'DELETE')
SELECT count(*) FILTER (WHERE o.order_id IS NULL)::BIGINT AS inserted,
       count(*) FILTER (WHERE o.order_id IS NOT NULL AND (o.order_status IS DISTINCT FROM b.order_status OR o.updated_at IS DISTINCT FROM b.updated_at))::BIGINT AS modified,
       ((SELECT count(*) FROM o) + count(*) FILTER (WHERE o.order_id IS NULL))::BIGINT AS total
FROM b LEFT JOIN o ON o.order_id = b.order_id
