-- Payment rows per type and for the fifteen lowest instalment counts.
SELECT 'payment_type' AS kind, payment_type AS value, count(*)::BIGINT AS payments FROM order_payments GROUP BY payment_type
UNION ALL
SELECT * FROM (SELECT 'installments', payment_installments::VARCHAR, count(*)::BIGINT FROM order_payments
               WHERE payment_installments IS NOT NULL GROUP BY payment_installments ORDER BY payment_installments LIMIT 15)
