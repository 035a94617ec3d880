-- One document per order with a known customer; children aggregated before joining.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
it AS (SELECT order_id, list({'product_id': product_id, 'seller_id': seller_id, 'price': price::DOUBLE, 'freight_value': freight_value::DOUBLE}
                             ORDER BY order_item_id, product_id, seller_id, price, freight_value NULLS FIRST) AS items
       FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
pay AS (SELECT order_id, sum(payment_value)::DOUBLE AS payment_total,
               first(payment_type ORDER BY payment_value DESC, payment_sequential) AS payment_type_main
        FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT o.order_id AS _id, o.order_status AS status, o.order_purchase_timestamp AS purchase_date,
       {'customer_id': c.customer_id, 'state': c.customer_state, 'city': c.customer_city} AS customer,
       coalesce(it.items, []) AS items, coalesce(pay.payment_total, 0.0) AS payment_total, pay.payment_type_main,
       NULL::INT AS review_score, TIMESTAMP '2021-06-30 00:00:00' AS etl_updated_at
FROM o JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pay ON pay.order_id = o.order_id
