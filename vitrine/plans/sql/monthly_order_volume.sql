-- Raw order rows per purchase month.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*)::BIGINT AS orders FROM order_headers GROUP BY 1
