-- Products whose category specification contains each JSON fragment (types must match).
WITH p AS (SELECT p.product_id, c.specifications::JSON AS s FROM products p
           JOIN category_names c ON c.product_category_name = p.product_category_name WHERE c.specifications IS NOT NULL)
SELECT 'voltage_220' AS fragment, product_id FROM p
WHERE json_type(s, '$.voltagem') = 'ARRAY'
  AND list_contains(list_transform(CAST(json_extract(s, '$.voltagem[*]') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x->>'$' END), '220V')
UNION ALL
SELECT 'removable_battery', product_id FROM p
WHERE json_type(s, '$.bateria') = 'OBJECT' AND json_type(s, '$.bateria.removivel') = 'BOOLEAN' AND (s->>'$.bateria.removivel') = 'true'
UNION ALL
SELECT 'warranty_12', product_id FROM p
WHERE json_type(s, '$.garantia_meses') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (s->>'$.garantia_meses')::DOUBLE = 12
