-- Orders per yearly partition (2016-2020) and the default partition (null).
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1)
SELECT CASE WHEN year(order_purchase_timestamp) BETWEEN 2016 AND 2020 THEN year(order_purchase_timestamp) END::INT AS purchase_year,
       count(*)::BIGINT AS orders
FROM o GROUP BY 1
