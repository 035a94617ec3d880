-- Which status each order had from when to when, from the change feed.
WITH c AS (SELECT order_id, updated_at, upper(operation) = 'DELETE' AS gone, order_status FROM order_changes
           QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY change_id DESC) = 1),
m AS (SELECT *, lag(gone) OVER w AS was_gone, lag(order_status) OVER w AS was FROM c WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)),
e AS (SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to FROM m
      WHERE gone OR coalesce(was_gone, true) OR order_status IS DISTINCT FROM was)
SELECT order_id, order_status, updated_at, valid_to, valid_to IS NULL FROM e WHERE NOT gone
