-- Raw order, item and payment rows charged to their first failing rule.
WITH zips AS (SELECT geolocation_zip_code_prefix AS zip FROM geo_points GROUP BY 1
  HAVING median(geolocation_lat) BETWEEN -34 AND 5.3 AND median(geolocation_lng) BETWEEN -74 AND -34),
qc AS (SELECT * FROM customers WHERE customer_zip_code_prefix IN (SELECT zip FROM zips)),
lo AS (SELECT h.* FROM order_headers h
       WHERE h.customer_id IN (SELECT customer_id FROM qc)
         AND h.order_status IN ('delivered','shipped','canceled','approved','processing','unavailable','invoiced','created')),
oi AS (SELECT CASE WHEN i.order_id NOT IN (SELECT order_id FROM lo) THEN 'unknown_order'
                   WHEN i.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                   WHEN i.seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'unknown_seller'
                   WHEN coalesce(i.order_item_id <= 0 OR i.price < 0 OR i.freight_value IS NULL OR i.freight_value < 0, true) THEN 'invalid_values' END AS reason
       FROM order_items i),
op AS (SELECT CASE WHEN p.order_id NOT IN (SELECT order_id FROM lo) THEN 'unknown_order'
                   WHEN coalesce(p.payment_sequential < 1 OR p.payment_type NOT IN ('credit_card','debit_card','boleto','voucher','not_defined')
                                 OR p.payment_installments < 1 OR p.payment_value <= 0, true) THEN 'invalid_values' END AS reason
       FROM order_payments p),
oo AS (SELECT CASE WHEN h.customer_id NOT IN (SELECT customer_id FROM qc) THEN 'unknown_customer'
                   WHEN h.order_status NOT IN ('delivered','shipped','canceled','approved','processing','unavailable','invoiced','created') THEN 'invalid_status' END AS reason
       FROM order_headers h),
g(table_name, reason) AS (VALUES ('orders','unknown_customer'), ('orders','invalid_status'), ('order_items','unknown_order'),
  ('order_items','unknown_product'), ('order_items','unknown_seller'), ('order_items','invalid_values'),
  ('order_payments','unknown_order'), ('order_payments','invalid_values'))
SELECT g.table_name, g.reason, (CASE g.table_name WHEN 'orders' THEN (SELECT count(*) FROM oo WHERE oo.reason = g.reason)
  WHEN 'order_items' THEN (SELECT count(*) FROM oi WHERE oi.reason = g.reason)
  ELSE (SELECT count(*) FROM op WHERE op.reason = g.reason) END)::BIGINT AS rows
FROM g
