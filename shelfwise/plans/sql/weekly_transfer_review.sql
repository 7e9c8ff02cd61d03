, moved AS (
    SELECT TRUE AS planned, send_org_id, receive_org_id, sku_id, send_date, qty FROM current_model WHERE output_kind = 'transfer'
    UNION ALL SELECT FALSE, send_org_id, receive_org_id, sku_id, send_date, send_qty FROM shipments WHERE status = 'submitted' AND move_kind = 'transfer' AND send_qty <> 0
)
, mine AS (SELECT store_id FROM stores WHERE store_kind = 'owned' AND is_open)
SELECT DATE '2026-06-22' AS week_date, send_org_id, receive_org_id, sku_id, CAST(coalesce(sum(qty) FILTER (WHERE planned), 0) AS BIGINT) AS model_qty, min(send_date) FILTER (WHERE planned) AS model_first_date,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT planned), 0) AS BIGINT) AS actual_qty, min(send_date) FILTER (WHERE NOT planned) AS actual_first_date
FROM moved
WHERE send_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28' AND send_org_id IN (FROM mine) AND receive_org_id IN (FROM mine) AND sku_id IN (SELECT sku_id FROM season_sku)
GROUP BY 2, 3, 4
