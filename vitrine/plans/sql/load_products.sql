-- Products with renamed length columns and packed dimensions.
SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length, product_photos_qty,
       CASE WHEN product_length_cm IS NULL THEN NULL ELSE
         {'length_cm': product_length_cm::DECIMAL(6,2), 'height_cm': product_height_cm::DECIMAL(6,2),
          'width_cm': product_width_cm::DECIMAL(6,2), 'weight_g': product_weight_g} END AS dims
FROM products
