-- One profile per person across all customer ids.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status, customer_id, order_purchase_timestamp) = 1),
own AS (SELECT * FROM o JOIN customers USING (customer_id)),
pay AS (SELECT customer_unique_id, sum(payment_value) AS paid FROM own JOIN (SELECT DISTINCT * FROM order_payments) USING (order_id) GROUP BY 1),
rev AS (SELECT customer_unique_id, avg(review_score) AS score FROM own JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id) GROUP BY 1),
cat AS (
  SELECT customer_unique_id, product_category_name FROM own JOIN (SELECT DISTINCT * FROM order_items) USING (order_id) JOIN products USING (product_id)
  WHERE product_category_name IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, product_category_name) = 1
),
latest AS (SELECT * FROM own QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp DESC, order_id DESC) = 1)
SELECT customer_unique_id, count(DISTINCT own.customer_id), count(*), count(*) FILTER (own.order_status = 'delivered'),
       min(own.order_purchase_timestamp), max(own.order_purchase_timestamp), any_value(l.customer_city), any_value(l.customer_state),
       coalesce(any_value(paid), 0), any_value(score), any_value(cat.product_category_name)
FROM own JOIN latest l USING (customer_unique_id) LEFT JOIN pay USING (customer_unique_id) LEFT JOIN rev USING (customer_unique_id)
LEFT JOIN cat USING (customer_unique_id) GROUP BY customer_unique_id
