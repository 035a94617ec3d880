-- Orders and total paid per customer state for 2017 purchases, over the documents.
SELECT customer.state AS state, count(*)::BIGINT AS orders, sum(payment_total) AS total_paid
FROM ({build_orders_summary}) d WHERE purchase_date >= TIMESTAMP '2017-01-01' AND purchase_date < TIMESTAMP '2018-01-01'
GROUP BY customer.state
