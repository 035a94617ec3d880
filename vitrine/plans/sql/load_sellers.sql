-- Sellers with city and state cut to their column widths.
SELECT seller_id, seller_zip_code_prefix, left(seller_city, 60) AS seller_city, left(seller_state, 2) AS seller_state FROM sellers
