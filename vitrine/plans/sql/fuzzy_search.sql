-- The five products whose category best resembles 'brinquedo educativo' (similarity >= 0.3).
WITH s AS (SELECT product_id, product_category_name,
                  TRIGRAM_SIM[TRIGRAMS[product_category_name] | TRIGRAMS['brinquedo educativo']] AS similarity
           FROM products WHERE product_category_name IS NOT NULL)
SELECT * FROM s WHERE similarity >= 0.3 ORDER BY similarity DESC, product_id LIMIT 5
