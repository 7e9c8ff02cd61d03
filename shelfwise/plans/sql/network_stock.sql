, parts AS (
    SELECT d.sku_id, d.on_hand_qty AS w, 0 AS s, 0 AS t FROM day_end d JOIN org_units o ON o.org_id = d.org_id WHERE o.org_code = 'WH01'
    UNION ALL SELECT d.sku_id, 0, d.on_hand_qty, 0 FROM day_end d JOIN org_units o ON o.org_id = d.org_id WHERE o.org_type = 'store'
    UNION ALL SELECT i.sku_id, 0, 0, i.in_transit_qty FROM in_transit i JOIN org_units o ON o.org_id = i.org_id WHERE o.org_type = 'store'
)
SELECT k.product_id, k.color_code, CAST(sum(w) AS BIGINT) AS warehouse_qty, CAST(sum(s) AS BIGINT) AS store_qty,
       CAST(sum(t) AS BIGINT) AS transit_qty, CAST(sum(w) + sum(s) + sum(t) AS BIGINT) AS total_qty
FROM parts p JOIN sku_master k ON k.sku_id = p.sku_id AND k.product_id IN (SELECT product_id FROM season_products)
GROUP BY 1, 2
