-- Order documents after a full sync (mid-2018) and an incremental sync at the reference time.
SELECT d.* EXCLUDE (etl_updated_at),
       CASE WHEN o.updated_at > TIMESTAMP '2018-07-01' THEN TIMESTAMP '2021-06-30 00:00:00' ELSE TIMESTAMP '2018-07-01 00:00:00' END AS etl_updated_at
FROM ({build_orders_summary}) d
JOIN (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1) o
  ON o.order_id = d._id
