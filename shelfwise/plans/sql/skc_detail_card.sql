, folded AS (
    SELECT k.product_id, k.color_code, CASE WHEN k.size_code IN ('2', '3', '4', '5', '6', '7') THEN k.size_code ELSE '100' END AS code,
           CASE WHEN k.size_name IN ('S', 'M', 'L', 'XL', 'XXL', 'XXXL', 's', 'm', 'l', 'xl', 'xxl', 'xxxl') THEN k.size_name ELSE 'other' END AS name,
           sum(CASE WHEN o.org_code = 'WH01' THEN d.on_hand_qty ELSE 0 END) AS w, sum(CASE WHEN o.org_type = 'store' THEN d.on_hand_qty ELSE 0 END) AS s
    FROM day_end d JOIN org_units o USING (org_id) JOIN season_sku k USING (sku_id)
    WHERE o.org_code = 'WH01' OR o.org_type = 'store' GROUP BY 1, 2, 3, 4
)
, cards AS (
    SELECT product_id, color_code, string_agg(name || '+' || w || '+' || code, ',' ORDER BY CAST(code AS INTEGER), name) AS warehouse_curve, CAST(sum(w) AS BIGINT) AS warehouse_qty,
           string_agg(name || '+' || s || '+' || code, ',' ORDER BY CAST(code AS INTEGER), name) AS store_curve, CAST(sum(s) AS BIGINT) AS store_qty
    FROM folded GROUP BY 1, 2
)
, ages AS (
    SELECT k.product_id, k.color_code, CAST(DATE '2026-06-28' - min(l.move_date) + 1 AS INTEGER) AS days_on_sale
    FROM ledger l JOIN sku_master k USING (sku_id)
    WHERE l.move_type IN ('retail', 'replenish_in', 'transfer_in') AND l.move_date <= DATE '2026-06-28' AND l.org_id IN (SELECT store_id FROM stores) GROUP BY 1, 2
)
, colours AS (SELECT product_id, color_code, max(color_name) AS color_name FROM sku_master GROUP BY 1, 2)
SELECT c.*, p.product_name, n.color_name, p.year_id, p.quarter_id, p.band, p.tiny_class, w.c.label AS label, a.days_on_sale
FROM cards c LEFT JOIN products p USING (product_id) LEFT JOIN colours n USING (product_id, color_code)
LEFT JOIN week_class w USING (product_id, color_code) LEFT JOIN ages a USING (product_id, color_code)
