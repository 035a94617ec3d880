-- Products tagged with all of, or any of, the listed tags (tags = [category]).
SELECT 'all_books_tech' AS query, product_id FROM products WHERE product_category_name = 'livros_tecnicos'
UNION ALL
SELECT 'any_books', product_id FROM products WHERE product_category_name IN ('livros_tecnicos', 'livros_romance')
