-- Categories without specifications and the products that lose them.
SELECT c.product_category_name, count(p.product_id) FROM category_names c LEFT JOIN products p USING (product_category_name)
WHERE c.specifications IS NULL GROUP BY 1
