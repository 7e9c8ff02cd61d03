, open_stores AS (SELECT store_id FROM stores WHERE is_open)
, parts AS (
    SELECT m.send_date AS day_date, m.receive_org_id AS store_id, m.product_id, m.color_code, m.qty AS mq, 0 AS aq
    FROM current_model m WHERE m.output_kind = 'replenish' AND m.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
      AND m.receive_org_id IN (SELECT store_id FROM open_stores)
    UNION ALL
    SELECT h.send_date, h.receive_org_id, k.product_id, k.color_code, 0, h.send_qty
    FROM shipments h JOIN sku_master k USING (sku_id)
    WHERE h.status = 'submitted' AND h.move_kind = 'replenish' AND h.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
      AND h.send_org_id IN (SELECT org_id FROM org_units WHERE org_code = 'WH01')
      AND h.receive_org_id IN (SELECT store_id FROM open_stores)
)
SELECT day_date, store_id, product_id, color_code, CAST(coalesce(sum(mq), 0) AS BIGINT) AS model_qty, CAST(coalesce(sum(aq), 0) AS BIGINT) AS actual_qty
FROM parts GROUP BY 1, 2, 3, 4
