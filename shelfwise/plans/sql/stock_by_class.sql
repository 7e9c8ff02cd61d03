, placed AS (
    SELECT d.sku_id, CASE WHEN o.org_code = 'WH01' THEN 1 WHEN o.org_type = 'store' THEN 2 END AS place, d.on_hand_qty AS q FROM day_end d JOIN org_units o USING (org_id)
    UNION ALL SELECT i.sku_id, 3, i.in_transit_qty FROM in_transit i JOIN org_units o USING (org_id) WHERE o.org_type = 'store'
)
, skcs AS (
    SELECT k.product_id, k.color_code, p.place, p.q, x.year_id, x.quarter_id, x.tiny_class, x.band, w.c
    FROM placed p JOIN season_sku k USING (sku_id) LEFT JOIN products x ON x.product_id = k.product_id
    LEFT JOIN week_class w ON w.product_id = k.product_id AND w.color_code = k.color_code
    WHERE p.place IS NOT NULL
)
, levels AS (
    SELECT 'class' AS level, year_id, quarter_id, tiny_class, NULL AS label, NULL AS stage, NULL AS band, place, q FROM skcs
    UNION ALL SELECT 'segment', year_id, quarter_id, NULL, c.label, c.stage, band, place, q FROM skcs WHERE c IS NOT NULL
)
SELECT level, year_id, quarter_id, tiny_class, label, stage, band, CAST(coalesce(sum(q) FILTER (WHERE place = 1), 0) AS BIGINT) AS warehouse_qty,
       CAST(coalesce(sum(q) FILTER (WHERE place = 2), 0) AS BIGINT) AS store_qty, CAST(coalesce(sum(q) FILTER (WHERE place = 3), 0) AS BIGINT) AS transit_qty
FROM levels GROUP BY 1, 2, 3, 4, 5, 6, 7
