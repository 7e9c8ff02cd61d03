SELECT d.org_id AS store_id, k.product_id, k.color_code,
       string_agg(k.size_name || '+' || CAST(d.on_hand_qty AS VARCHAR) || '+' || k.size_code, ',' ORDER BY CAST(k.size_code AS INTEGER), k.size_code) AS curve,
       CAST(sum(d.on_hand_qty) AS BIGINT) AS total_qty
FROM day_end d JOIN sku_master k ON k.sku_id = d.sku_id
WHERE d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
GROUP BY 1, 2, 3
