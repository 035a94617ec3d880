-- Products with more than five photos whose category resembles 'iluminacao'.
WITH s AS (SELECT product_id, product_category_name, product_photos_qty,
                  TRIGRAM_SIM[TRIGRAMS[product_category_name] | TRIGRAMS['iluminacao']] AS similarity
           FROM products WHERE product_category_name IS NOT NULL AND product_photos_qty > 5)
SELECT * FROM s WHERE similarity >= 0.3 ORDER BY similarity DESC, product_id LIMIT 20
