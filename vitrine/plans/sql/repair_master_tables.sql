-- Rows whose state code or category name breaks its rule, with the repaired value.
WITH r AS (
  SELECT 'customers' AS t, customer_id AS id, customer_state AS old, upper(trim(customer_state, ' ')) AS new FROM customers
  UNION ALL SELECT 'sellers', seller_id, seller_state, upper(trim(seller_state, ' ')) FROM sellers
)
SELECT *, regexp_full_match(new, '[A-Z]{2}'), TIMESTAMP '2021-06-30' FROM r WHERE NOT regexp_full_match(old, '[A-Z]{2}')
UNION ALL
SELECT 'products', product_id, product_category_name, lower(trim(product_category_name, ' ')) AS new,
       new IN (SELECT product_category_name FROM category_names), TIMESTAMP '2021-06-30'
FROM products WHERE product_category_name NOT IN (SELECT product_category_name FROM category_names)
