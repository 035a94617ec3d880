-- Sales totals per seller over delivered orders, zeros for sellers without sales.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
it AS (SELECT DISTINCT * FROM order_items),
agg AS (
  SELECT it.seller_id, count(DISTINCT it.order_id) AS total_orders, count(*) AS total_items, sum(it.price) AS gross_sales
  FROM it JOIN o ON o.order_id = it.order_id AND o.order_status = 'delivered' GROUP BY it.seller_id
)
SELECT s.seller_id, s.seller_state, s.seller_city, coalesce(a.total_orders, 0)::BIGINT AS total_orders,
       coalesce(a.total_items, 0)::BIGINT AS total_items, coalesce(a.gross_sales, 0)::DECIMAL(18,2) AS gross_sales,
       coalesce(MEAN_HALF_UP[a.gross_sales | a.total_items | 2], 0)::DECIMAL(10,2) AS avg_price,
       TIMESTAMP '2021-06-30 00:00:00' AS computed_at
FROM sellers s LEFT JOIN agg a ON a.seller_id = s.seller_id
