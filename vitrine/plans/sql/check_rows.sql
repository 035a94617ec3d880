-- Raw rows breaking each declared row rule (a rule yielding null passes).
SELECT 'customers' AS table_name, 'zip_not_null' AS rule, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)::BIGINT AS failed_rows FROM customers
UNION ALL SELECT 'customers', 'state_pattern', count(*) FILTER (WHERE NOT regexp_full_match(customer_state, '[A-Z]{2}')) FROM customers
UNION ALL SELECT 'sellers', 'state_pattern', count(*) FILTER (WHERE NOT regexp_full_match(seller_state, '[A-Z]{2}')) FROM sellers
UNION ALL SELECT 'geo_points', 'lat_range', count(*) FILTER (WHERE NOT geolocation_lat BETWEEN -33.75 AND 5.27) FROM geo_points
UNION ALL SELECT 'geo_points', 'lng_range', count(*) FILTER (WHERE NOT geolocation_lng BETWEEN -73.99 AND -34.73) FROM geo_points
UNION ALL SELECT 'order_headers', 'status_enum', count(*) FILTER (WHERE order_status NOT IN ('delivered','shipped','canceled','approved','processing','unavailable','invoiced','created')) FROM order_headers
UNION ALL SELECT 'order_items', 'item_id_positive', count(*) FILTER (WHERE order_item_id <= 0) FROM order_items
UNION ALL SELECT 'order_items', 'price_nonnegative', count(*) FILTER (WHERE price < 0) FROM order_items
UNION ALL SELECT 'order_items', 'freight_nonnegative', count(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'order_payments', 'sequence_positive', count(*) FILTER (WHERE payment_sequential < 1) FROM order_payments
UNION ALL SELECT 'order_payments', 'type_enum', count(*) FILTER (WHERE payment_type NOT IN ('credit_card','debit_card','boleto','voucher','not_defined')) FROM order_payments
UNION ALL SELECT 'order_payments', 'installments_positive', count(*) FILTER (WHERE payment_installments < 1) FROM order_payments
UNION ALL SELECT 'order_payments', 'value_positive', count(*) FILTER (WHERE payment_value <= 0) FROM order_payments
UNION ALL SELECT 'order_reviews', 'score_range', count(*) FILTER (WHERE NOT review_score BETWEEN 1 AND 5) FROM order_reviews
UNION ALL SELECT 'promotions', 'discount_range', count(*) FILTER (WHERE NOT discount_pct BETWEEN 0 AND 100) FROM promotions
