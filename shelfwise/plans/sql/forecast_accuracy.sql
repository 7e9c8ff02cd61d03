, fc AS (
    SELECT product_id, color_code, max(qty) AS f FROM current_model
    WHERE output_kind = 'forecast' AND run_date = DATE '2026-06-01' AND receive_org_id IN (SELECT org_id FROM org_units WHERE org_type = 'root')
    GROUP BY 1, 2 HAVING max(qty) IS NOT NULL
)
, stocked AS (
    SELECT d.org_id AS store_id, k.product_id, k.color_code FROM stock_snapshots d JOIN sku_master k USING (sku_id)
    WHERE d.snapshot_kind = 'day_end' AND d.snapshot_date = DATE '2026-05-31' AND d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
    GROUP BY 1, 2, 3 HAVING sum(d.on_hand_qty) > 0
)
, act AS (
    SELECT c.product_id, c.color_code, sum(c.qty) AS a FROM clean_sales c JOIN stocked s USING (store_id, product_id, color_code)
    WHERE c.sale_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-28' GROUP BY 1, 2
)
SELECT fc.product_id, fc.color_code, fc.f AS forecast_qty, CAST(act.a AS BIGINT) AS actual_qty,
       CASE WHEN act.a IS NULL THEN NULL WHEN act.a <= 0 OR fc.f >= 2 * act.a THEN 0.0 ELSE 1 - abs(fc.f - act.a) / act.a END AS accuracy
FROM fc LEFT JOIN act USING (product_id, color_code)
