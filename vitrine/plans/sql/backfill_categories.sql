-- Translations plus each untranslated product category mapped to itself.
SELECT product_category_name, product_category_name_english FROM category_names
UNION ALL
SELECT DISTINCT product_category_name, product_category_name FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names)
