, per AS (
    SELECT d.snapshot_date, d.org_id, k.product_id, k.color_code, sum(d.on_hand_qty) AS q
    FROM stock_snapshots d JOIN stores s ON s.store_id = d.org_id AND s.store_kind = 'owned'
    JOIN sku_master k ON k.sku_id = d.sku_id
    WHERE d.snapshot_kind = 'day_end' AND d.snapshot_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
    GROUP BY 1, 2, 3, 4
)
SELECT snapshot_date AS stock_date, product_id, color_code, CAST(count(*) FILTER (WHERE q > 0) AS INTEGER) AS stocked_stores
FROM per GROUP BY 1, 2, 3
