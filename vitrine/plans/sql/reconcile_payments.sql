-- Orders whose payments differ from the value of their items plus freight.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status, customer_id, order_purchase_timestamp) = 1),
i AS (SELECT order_id, count(*) AS n, sum(price + coalesce(freight_value, 0)) AS v FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT o.order_id, o.order_status, coalesce(i.n, 0), coalesce(p.n, 0), coalesce(i.v, 0) AS item_total, coalesce(p.v, 0) AS paid_total,
       paid_total - item_total
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) WHERE paid_total <> item_total
