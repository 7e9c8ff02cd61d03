, toc AS (SELECT store_id FROM stores WHERE is_toc)
, rows AS (SELECT * FROM day_end WHERE org_id IN (SELECT store_id FROM toc))
, grid AS (
    SELECT DISTINCT r.org_id AS store_id, k2.sku_id FROM rows r JOIN sku_master k ON k.sku_id = r.sku_id JOIN sku_master k2 ON k2.product_id = k.product_id
)
, cur AS (
    SELECT org_id AS store_id, sku_id, target_qty, CASE WHEN target_qty > 0 THEN 'Y' ELSE target_active END AS active
    FROM day_end WHERE target_qty IS NOT NULL AND target_active IS NOT NULL AND trim(target_active) <> ''
)
, model AS (SELECT receive_org_id AS store_id, sku_id, max(qty) AS m FROM current_model WHERE output_kind = 'stock_target' AND run_date = DATE '2026-06-28' GROUP BY 1, 2)
SELECT g.store_id, g.sku_id,
       CAST(CASE WHEN c.active IS NULL THEN NULL WHEN c.target_qty > 0 AND m.m IS NOT NULL THEN m.m ELSE c.target_qty END AS INTEGER) AS target_qty,
       coalesce(c.active, 'N') AS active, CAST(coalesce(r.on_hand_qty, 0) AS INTEGER) AS on_hand_qty, CAST(coalesce(r.in_transit_qty, 0) AS INTEGER) AS in_transit_qty
FROM grid g LEFT JOIN cur c USING (store_id, sku_id) LEFT JOIN model m USING (store_id, sku_id)
LEFT JOIN rows r ON r.org_id = g.store_id AND r.sku_id = g.sku_id
