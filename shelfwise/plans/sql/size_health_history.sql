, de AS (
    SELECT * FROM stock_snapshots WHERE snapshot_kind = 'day_end' AND snapshot_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
)
, eligible AS (SELECT product_id, color_code FROM sku_master GROUP BY 1, 2 HAVING count(DISTINCT size_code) >= 3)
, seq AS (
    SELECT d.snapshot_date, d.org_id AS store_id, k.product_id, k.color_code, k.size_name,
           lead(k.size_name, 1) OVER w AS n1, lead(k.size_name, 2) OVER w AS n2
    FROM de d JOIN sku_master k ON k.sku_id = d.sku_id JOIN eligible e ON e.product_id = k.product_id AND e.color_code = k.color_code
    WHERE d.on_hand_qty > 0 AND d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
    WINDOW w AS (PARTITION BY d.snapshot_date, d.org_id, k.product_id, k.color_code ORDER BY CAST(k.size_code AS INTEGER), k.size_name)
)
, flags AS (
    SELECT s.snapshot_date, s.store_id, s.product_id, s.color_code,
           coalesce(bool_or(CASE WHEN st.region_code IN ('R1', 'R2')
                        THEN (s.size_name, s.n1, s.n2) IN (('M', 'L', 'XL'), ('L', 'XL', 'XXL'))
                        ELSE (s.size_name, s.n1, s.n2) IN (('S', 'M', 'L'), ('M', 'L', 'XL')) END), FALSE) AS is_full
    FROM seq s LEFT JOIN stores st ON st.store_id = s.store_id GROUP BY 1, 2, 3, 4
)
, rates AS (
    SELECT snapshot_date, product_id, color_code, CAST(count(*) FILTER (WHERE NOT is_full) AS DOUBLE) / count(*) AS broken_rate
    FROM flags GROUP BY 1, 2, 3
)
, counts AS (
    SELECT snapshot_date, product_id, color_code, CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS stocked_stores FROM (
        SELECT d.snapshot_date, d.org_id, k.product_id, k.color_code, sum(d.on_hand_qty) AS q
        FROM de d JOIN stores s ON s.store_id = d.org_id AND s.store_kind = 'owned' JOIN sku_master k ON k.sku_id = d.sku_id
        GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2, 3
)
SELECT coalesce(c.snapshot_date, r.snapshot_date) AS stock_date, coalesce(c.product_id, r.product_id) AS product_id,
       coalesce(c.color_code, r.color_code) AS color_code, c.stocked_stores, r.broken_rate
FROM counts c FULL JOIN rates r ON c.snapshot_date = r.snapshot_date AND c.product_id = r.product_id AND c.color_code = r.color_code
