-- Customers per customer state and sellers per seller state.
SELECT 'customers' AS entity, customer_state AS state, count(*)::BIGINT AS count FROM customers GROUP BY customer_state
UNION ALL
SELECT 'sellers', seller_state, count(*)::BIGINT FROM sellers GROUP BY seller_state
