-- Orders and total paid in SP since 2018 over the documents.
SELECT 'SP' AS state, count(*)::BIGINT AS orders, coalesce(sum(payment_total), 0.0) AS total_paid
FROM ({build_orders_summary}) d WHERE customer.state = 'SP' AND purchase_date >= TIMESTAMP '2018-01-01'
