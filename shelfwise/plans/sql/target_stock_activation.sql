SELECT snapshot_date AS stock_date, org_id, sku_id, target_qty,
       CASE WHEN target_qty > 0 THEN 'Y' ELSE target_active END AS active
FROM day_end WHERE target_qty IS NOT NULL AND target_active IS NOT NULL AND trim(target_active) <> ''
