-- Latest audit entries of the order table whose new status is 'canceled'.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1), latest AS (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1), before AS (SELECT order_id, order_status FROM o),
after AS (
  SELECT coalesce(b.order_id, l.order_id) AS order_id, CASE WHEN l.order_id IS NULL THEN b.order_status ELSE l.order_status END AS order_status
  FROM before b FULL OUTER JOIN latest l ON l.order_id = b.order_id
  WHERE l.order_id IS NULL OR upper(l.operation) <> 'DELETE'),
audit AS (
  SELECT coalesce(b.order_id, a.order_id) AS record_pk,
         CASE WHEN b.order_id IS NULL THEN 'I' WHEN a.order_id IS NULL THEN 'D' ELSE 'U' END AS operation,
         a.order_status AS after_status
  FROM before b FULL OUTER JOIN after a ON a.order_id = b.order_id
  WHERE b.order_id IS NULL OR a.order_id IS NULL OR b.order_status IS DISTINCT FROM a.order_status)
SELECT record_pk, operation, TIMESTAMP '2021-06-30 00:00:00' AS changed_at FROM audit
WHERE operation IN ('I', 'U') AND after_status = 'canceled' ORDER BY record_pk LIMIT 20
