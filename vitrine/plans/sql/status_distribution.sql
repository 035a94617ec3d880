-- Count and share of raw order rows per status.
SELECT order_status, count(*)::BIGINT AS orders, count(*) * 100.0 / (SELECT count(*) FROM order_headers) AS share_pct
FROM order_headers GROUP BY order_status
