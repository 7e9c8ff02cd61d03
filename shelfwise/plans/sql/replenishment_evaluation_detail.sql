, sent AS (
    SELECT receive_org_id AS store_id, sku_id, qty AS m, 0 AS a FROM current_model
    WHERE output_kind = 'replenish' AND send_date = DATE '2026-06-28' AND send_org_id IN (SELECT org_id FROM org_units WHERE org_code = 'WH01')
    UNION ALL SELECT receive_org_id, sku_id, 0, send_qty FROM shipments
    WHERE status = 'submitted' AND move_kind = 'replenish' AND send_date = DATE '2026-06-28' AND send_org_id IN (SELECT org_id FROM org_units WHERE org_code = 'WH01')
)
, pairs AS (
    SELECT store_id, sku_id, CAST(coalesce(sum(m), 0) AS BIGINT) AS model_qty, CAST(coalesce(sum(a), 0) AS BIGINT) AS actual_qty FROM sent
    WHERE store_id IN (SELECT store_id FROM stores WHERE is_open) AND sku_id IN (SELECT sku_id FROM season_sku) GROUP BY 1, 2
)
, sold AS (
    SELECT store_id, sku_id, CAST(coalesce(sum(qty) FILTER (WHERE sale_date >= DATE '2026-06-21'), 0) AS BIGINT) AS sales_week_1,
           CAST(coalesce(sum(qty) FILTER (WHERE sale_date < DATE '2026-06-21'), 0) AS BIGINT) AS sales_week_2
    FROM clean_sales WHERE sale_date BETWEEN DATE '2026-06-14' AND DATE '2026-06-27' GROUP BY 1, 2
)
SELECT p.*, d.on_hand_qty AS stock_qty, (SELECT max(qty) FROM current_model m WHERE m.output_kind = 'stock_target' AND m.run_date = DATE '2026-06-28' AND m.receive_org_id = p.store_id AND m.sku_id = p.sku_id) AS target_qty,
       s.sales_week_1, s.sales_week_2
FROM pairs p LEFT JOIN sold s USING (store_id, sku_id)
LEFT JOIN stock_snapshots d ON d.snapshot_kind = 'day_end' AND d.snapshot_date = DATE '2026-06-27' AND d.org_id = p.store_id AND d.sku_id = p.sku_id
