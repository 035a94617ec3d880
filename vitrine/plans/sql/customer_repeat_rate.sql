-- Persons per first-purchase cohort and those buying again within 90, 180 and 365 days.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
b AS (SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts FROM o JOIN customers c ON c.customer_id = o.customer_id
      WHERE o.order_status = 'delivered'),
f AS (SELECT p, min(ts) AS first_ts FROM b GROUP BY p),
s AS (SELECT f.p, f.first_ts, min(b.ts) AS second_ts FROM f LEFT JOIN b ON b.p = f.p AND b.ts > f.first_ts GROUP BY f.p, f.first_ts),
g AS (SELECT *, epoch_us(second_ts - first_ts) / 86400000000.0 AS gap FROM s)
SELECT date_trunc('month', first_ts)::DATE AS cohort_month, count(*)::BIGINT AS persons,
       count(*) FILTER (WHERE gap <= 90)::BIGINT AS repeat_within_90d, count(*) FILTER (WHERE gap <= 180)::BIGINT AS repeat_within_180d,
       count(*) FILTER (WHERE gap <= 365)::BIGINT AS repeat_within_365d
FROM g GROUP BY 1
