SELECT d.org_id AS store_id, s.product_id, s.color_code, CAST(sum(d.on_hand_qty) AS BIGINT) AS stock_qty, CAST(count(*) AS INTEGER) AS sku_rows
FROM day_end d
JOIN stores t ON t.store_id = d.org_id AND t.store_kind = 'owned' AND t.is_open
JOIN sku_master s ON s.sku_id = d.sku_id AND s.product_id IN (SELECT product_id FROM season_products)
GROUP BY 1, 2, 3
