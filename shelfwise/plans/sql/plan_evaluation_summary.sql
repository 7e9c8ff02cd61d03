, wh AS (SELECT org_id FROM org_units WHERE org_code = 'WH01')
, open_stores AS (SELECT store_id FROM stores WHERE is_open)
, rep AS (
    SELECT day_date, (SELECT org_id FROM wh) AS send_org_id, store_id AS receive_org_id, product_id, color_code, sum(mq) AS mq, sum(aq) AS aq FROM (
        SELECT m.send_date AS day_date, m.receive_org_id AS store_id, m.product_id, m.color_code, coalesce(m.qty, 0) AS mq, 0 AS aq
        FROM current_model m WHERE m.output_kind = 'replenish' AND m.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
          AND m.receive_org_id IN (SELECT store_id FROM open_stores)
        UNION ALL
        SELECT h.send_date, h.receive_org_id, k.product_id, k.color_code, 0, h.send_qty
        FROM shipments h JOIN sku_master k USING (sku_id)
        WHERE h.status = 'submitted' AND h.move_kind = 'replenish' AND h.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
          AND h.send_org_id IN (SELECT org_id FROM wh) AND h.receive_org_id IN (SELECT store_id FROM open_stores)
    ) GROUP BY 1, 2, 3, 4, 5
)
, tra AS (
    SELECT day_date, send_org_id, receive_org_id, product_id, color_code, sum(mq) AS mq, sum(aq) AS aq FROM (
        SELECT m.send_date AS day_date, m.send_org_id, m.receive_org_id, m.product_id, m.color_code, coalesce(m.qty, 0) AS mq, 0 AS aq
        FROM current_model m WHERE m.output_kind = 'transfer' AND m.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
        UNION ALL
        SELECT h.send_date, h.send_org_id, h.receive_org_id, k.product_id, k.color_code, 0, h.send_qty
        FROM shipments h JOIN sku_master k USING (sku_id)
        WHERE h.status = 'submitted' AND h.move_kind = 'transfer' AND h.send_qty > 0 AND h.send_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-28'
    ) WHERE send_org_id IN (SELECT store_id FROM open_stores) AND receive_org_id IN (SELECT store_id FROM open_stores)
    GROUP BY 1, 2, 3, 4, 5
)
, both_sides AS (
    SELECT day_date, 'replenish' AS move_type, 'model' AS side, mq AS qty, send_org_id, receive_org_id, product_id, color_code FROM rep WHERE mq > 0
    UNION ALL SELECT day_date, 'replenish', 'actual', aq, send_org_id, receive_org_id, product_id, color_code FROM rep WHERE aq > 0
    UNION ALL SELECT day_date, 'transfer', 'model', mq, send_org_id, receive_org_id, product_id, color_code FROM tra WHERE mq > 0
    UNION ALL SELECT day_date, 'transfer', 'actual', aq, send_org_id, receive_org_id, product_id, color_code FROM tra WHERE aq > 0
)
SELECT day_date, move_type, side, CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT (send_org_id, receive_org_id)) AS packages,
       count(DISTINCT (product_id, color_code)) AS skcs, count(DISTINCT send_org_id) AS senders, count(DISTINCT receive_org_id) AS receivers
FROM both_sides GROUP BY 1, 2, 3
