-- Order documents breaking validator rules, with every broken rule in ascending order.
WITH d AS ({build_orders_summary}),
f AS (
  SELECT _id, list_filter([
    CASE WHEN customer.customer_id IS NULL THEN 'customer_id_present' END,
    CASE WHEN NOT coalesce(list_bool_and(list_transform(items, lambda x: x.price IS NOT NULL AND x.freight_value IS NOT NULL AND x.price >= 0 AND x.freight_value >= 0)), true) THEN 'item_values' END,
    CASE WHEN len(items) < 1 THEN 'items_min_one' END,
    CASE WHEN payment_total < 0 THEN 'payment_total_nonnegative' END,
    CASE WHEN purchase_date IS NULL THEN 'purchase_date_present' END,
    CASE WHEN review_score IS NOT NULL AND NOT review_score BETWEEN 1 AND 5 THEN 'review_score_range' END,
    CASE WHEN NOT coalesce(regexp_full_match(customer.state, '[A-Z]{2}'), false) THEN 'state_pattern' END,
    CASE WHEN status IS NULL OR status NOT IN ('delivered','shipped','canceled','approved','processing','unavailable','invoiced','created') THEN 'status_enum' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM d)
SELECT _id, failed_rules FROM f WHERE len(failed_rules) > 0
