-- Latest UPDATE per order applied, updated_at stamped with the reference time.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
u AS (SELECT * FROM order_changes WHERE upper(operation) = 'UPDATE'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1)
SELECT o.order_id, CASE WHEN u.order_id IS NULL THEN o.order_status ELSE u.order_status END AS order_status,
       CASE WHEN u.order_id IS NULL THEN o.updated_at ELSE TIMESTAMP '2021-06-30 00:00:00' END AS updated_at
FROM o LEFT JOIN u ON u.order_id = o.order_id
