-- Monthly sales per English category over delivered orders.
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_status) = 1),
cats AS (
  SELECT product_category_name, product_category_name_english FROM category_names
  UNION ALL
  SELECT DISTINCT p.product_category_name, p.product_category_name FROM products p
  WHERE p.product_category_name IS NOT NULL
    AND p.product_category_name NOT IN (SELECT product_category_name FROM category_names)
),
it AS (SELECT DISTINCT * FROM order_items),
lines AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS year_month,
         CASE WHEN p.product_category_name IS NULL THEN 'sin_categoria' ELSE c.product_category_name_english END AS category,
         it.order_id, it.price, it.freight_value
  FROM it JOIN o ON it.order_id = o.order_id AND o.order_status = 'delivered'
  JOIN products p ON p.product_id = it.product_id
  LEFT JOIN cats c ON c.product_category_name = p.product_category_name
)
SELECT year_month, category, count(DISTINCT order_id)::BIGINT AS orders_count, count(*)::BIGINT AS items_count,
       sum(price)::DECIMAL(18,2) AS gross_sales, sum(freight_value)::DECIMAL(18,2) AS total_freight,
       sum(price + freight_value)::DECIMAL(18,2) AS gross_revenue,
       MEAN_HALF_UP[sum(price) | count(price) | 2]::DECIMAL(10,2) AS avg_item_price,
       MEAN_HALF_UP[sum(freight_value) | count(freight_value) | 2]::DECIMAL(10,2) AS avg_freight
FROM lines GROUP BY year_month, category
