, scope_sku AS (SELECT sku_id FROM sku_master WHERE product_id IN (SELECT product_id FROM season_products))
, scope_store AS (SELECT store_id FROM stores WHERE store_kind = 'owned' AND is_open)
, parts AS (
    SELECT org_id AS store_id, sku_id, on_hand_qty AS h, 0 AS tr FROM day_end
    UNION ALL SELECT org_id, sku_id, 0, in_transit_qty FROM in_transit
)
SELECT store_id, sku_id, CAST(sum(h) AS BIGINT) AS on_hand_qty, CAST(sum(tr) AS BIGINT) AS in_transit_qty, CAST(sum(h) + sum(tr) AS BIGINT) AS available_qty
FROM parts WHERE store_id IN (SELECT store_id FROM scope_store) AND sku_id IN (SELECT sku_id FROM scope_sku)
GROUP BY 1, 2
