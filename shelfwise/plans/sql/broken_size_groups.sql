, counted AS (
    SELECT 'skc' AS level, product_id, color_code, NULL AS city_id, NULL AS label, NULL AS stage, NULL AS year_id, NULL AS quarter_id, NULL AS band, is_full FROM size_runs WHERE NOT late
    UNION ALL SELECT 'skc_city', product_id, color_code, city_id, NULL, NULL, NULL, NULL, NULL, is_full FROM size_runs WHERE NOT late
    UNION ALL SELECT 'segment', NULL, NULL, NULL, w.c.label, w.c.stage, p.year_id, p.quarter_id, p.band, is_full
    FROM size_runs r JOIN week_class w USING (product_id, color_code) LEFT JOIN products p USING (product_id) WHERE NOT late
)
SELECT level, product_id, color_code, city_id, label, stage, year_id, quarter_id, band, count(*) AS stocked_count, count(*) FILTER (WHERE NOT is_full) AS broken_count, CAST(count(*) FILTER (WHERE NOT is_full) AS DOUBLE) / count(*) AS broken_rate
FROM counted GROUP BY ALL
