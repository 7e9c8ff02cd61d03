SELECT DATE '2026-06-28' AS day_date, p.product_id, r.org_id AS region_id
FROM season_products p CROSS JOIN (SELECT org_id FROM org_units WHERE org_type = 'region') r
