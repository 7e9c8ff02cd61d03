SELECT h.receive_org_id AS store_id, k.product_id, k.color_code, min(h.send_date) AS first_send_date,
       min(h.receive_date) FILTER (WHERE h.receive_date <= DATE '2026-06-28') AS first_receive_date
FROM shipments h JOIN sku_master k ON k.sku_id = h.sku_id
WHERE h.status = 'submitted' AND h.move_kind = 'replenish' AND h.send_date <= DATE '2026-06-28'
  AND h.send_org_id IN (SELECT org_id FROM org_units WHERE org_code = 'WH01')
GROUP BY 1, 2, 3
