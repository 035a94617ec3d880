-- Order rows of the orders that received a one-star review.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1)
SELECT * FROM o WHERE order_id IN (SELECT order_id FROM order_reviews WHERE review_score = 1)
