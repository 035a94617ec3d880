-- Review score of each order document from the order's latest review.
WITH r AS (SELECT order_id, review_score FROM order_reviews
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC, review_id DESC) = 1)
SELECT d._id, r.review_score FROM ({build_orders_summary}) d LEFT JOIN r ON r.order_id = d._id
