, eligible AS (SELECT product_id, color_code FROM sku_master GROUP BY 1, 2 HAVING count(DISTINCT size_code) >= 3)
, pos AS (
    SELECT d.org_id AS store_id, k.product_id, k.color_code, k.size_name, CAST(k.size_code AS INTEGER) AS o
    FROM day_end d JOIN sku_master k ON k.sku_id = d.sku_id
    JOIN eligible e ON e.product_id = k.product_id AND e.color_code = k.color_code
    WHERE d.on_hand_qty > 0 AND d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
)
, seq AS (
    SELECT store_id, product_id, color_code, size_name,
           lead(size_name, 1) OVER w AS n1, lead(size_name, 2) OVER w AS n2
    FROM pos WINDOW w AS (PARTITION BY store_id, product_id, color_code ORDER BY o, size_name)
)
, north AS (SELECT store_id FROM stores WHERE region_code IN ('R1', 'R2'))
SELECT s.store_id, s.product_id, s.color_code, CAST(count(*) AS INTEGER) AS stocked_sizes,
       coalesce(bool_or(CASE WHEN s.store_id IN (SELECT store_id FROM north)
                    THEN (s.size_name, s.n1, s.n2) IN (('M', 'L', 'XL'), ('L', 'XL', 'XXL'))
                    ELSE (s.size_name, s.n1, s.n2) IN (('S', 'M', 'L'), ('M', 'L', 'XL')) END), FALSE) AS is_full
FROM seq s GROUP BY 1, 2, 3
