-- Per seller: shipped items, items handed over after their shipping limit, and review scores of late and on-time items.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status,
             order_delivered_carrier_date NULLS FIRST) = 1),
it AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, avg(review_score::DOUBLE) AS score FROM order_reviews GROUP BY order_id),
j AS (SELECT it.seller_id, o.order_delivered_carrier_date > it.shipping_limit_date AS late, s.score
      FROM it JOIN o ON o.order_id = it.order_id AND o.order_delivered_carrier_date IS NOT NULL
      LEFT JOIN s ON s.order_id = it.order_id)
SELECT seller_id, count(*)::BIGINT AS shipped_items, count(*) FILTER (WHERE late)::BIGINT AS late_items,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       avg(score) FILTER (WHERE late) AS late_review_score, avg(score) FILTER (WHERE NOT late) AS on_time_review_score
FROM j GROUP BY seller_id
