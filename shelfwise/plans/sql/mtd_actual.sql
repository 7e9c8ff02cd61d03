, per AS (
    SELECT c.store_id, s.city_id, s.region_id, sum(c.line_amount) AS a
    FROM clean_sales c JOIN stores s ON s.store_id = c.store_id AND s.store_kind = 'owned'
    WHERE c.sale_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28'
    GROUP BY 1, 2, 3
)
SELECT store_id AS org_id, 'store' AS org_level, CAST(a AS DECIMAL(28,2)) AS amount_mtd FROM per
UNION ALL SELECT city_id, 'city', CAST(sum(a) AS DECIMAL(28,2)) FROM per WHERE city_id IS NOT NULL GROUP BY city_id
UNION ALL SELECT region_id, 'region', CAST(sum(a) AS DECIMAL(28,2)) FROM per WHERE region_id IS NOT NULL GROUP BY region_id
UNION ALL SELECT (SELECT org_id FROM org_units WHERE org_type = 'root'), 'root', CAST(sum(a) AS DECIMAL(28,2)) FROM per
