, open_stores AS (SELECT store_id FROM stores WHERE is_open)
, parts AS (
    SELECT m.send_date AS day_date, m.send_org_id, m.receive_org_id, m.product_id, m.color_code, m.qty AS mq, 0 AS aq
    FROM current_model m WHERE m.output_kind = 'transfer' AND m.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
    UNION ALL
    SELECT h.send_date, h.send_org_id, h.receive_org_id, k.product_id, k.color_code, 0, h.send_qty
    FROM shipments h JOIN sku_master k USING (sku_id)
    WHERE h.status = 'submitted' AND h.move_kind = 'transfer' AND h.send_qty > 0 AND h.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
)
SELECT day_date, send_org_id, receive_org_id, product_id, color_code, CAST(coalesce(sum(mq), 0) AS BIGINT) AS model_qty, CAST(coalesce(sum(aq), 0) AS BIGINT) AS actual_qty
FROM parts
WHERE send_org_id IN (SELECT store_id FROM open_stores) AND receive_org_id IN (SELECT store_id FROM open_stores)
GROUP BY 1, 2, 3, 4, 5
