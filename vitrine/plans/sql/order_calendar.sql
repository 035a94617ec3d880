-- Calendar attributes of every raw order row (Monday = 0).
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month, year(order_purchase_timestamp)::INT AS year,
       month(order_purchase_timestamp)::INT AS month, (isodow(order_purchase_timestamp) - 1)::INT AS weekday,
       hour(order_purchase_timestamp)::INT AS hour
FROM order_headers
