SELECT d.snapshot_date AS stock_date, d.org_id, d.sku_id,
       CAST(CASE WHEN o.org_code = 'WH01' THEN coalesce(d.allocatable_qty, 0) ELSE d.on_hand_qty END AS INTEGER) AS stock_qty
FROM day_end d JOIN org_units o ON o.org_id = d.org_id AND o.org_type IN ('store', 'warehouse')
WHERE d.sku_id IN (SELECT sku_id FROM sku_master WHERE product_id IN (SELECT product_id FROM season_products))
