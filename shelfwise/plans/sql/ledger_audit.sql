, documents AS (
    SELECT store_id AS org_id, sku_id, sale_date AS day, 'sold' AS flow, qty FROM clean_sales
    UNION ALL SELECT receive_org_id, sku_id, receive_date, 'received', receive_qty FROM shipments WHERE status = 'submitted'
    UNION ALL SELECT send_org_id, sku_id, send_date, 'sent', send_qty FROM shipments WHERE status = 'submitted'
)
, booked AS (
    SELECT org_id, sku_id, move_date AS day,
           CASE WHEN move_type LIKE 'retail%' THEN 'sold' WHEN move_type LIKE '%_in' THEN 'received' ELSE 'sent' END AS flow,
           CASE WHEN move_type LIKE '%_in' THEN signed_qty ELSE -signed_qty END AS qty
    FROM ledger WHERE move_type IN ('retail', 'retail_return', 'replenish_in', 'transfer_in', 'return_in', 'replenish_out', 'transfer_out', 'return_out')
)
, both_sides AS (
    SELECT org_id, sku_id, day, flow, qty AS ledger_qty, 0 AS document_qty FROM booked
    UNION ALL SELECT org_id, sku_id, day, flow, 0, coalesce(qty, 0) FROM documents
    WHERE org_id IN (SELECT org_id FROM org_units) AND sku_id IN (SELECT sku_id FROM sku_master)
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, org_id, sku_id, flow, sum(ledger_qty) AS ledger_qty, sum(document_qty) AS document_qty
FROM both_sides WHERE day <= DATE '2026-06-28'
GROUP BY 1, 2, 3, 4 HAVING sum(ledger_qty) <> sum(document_qty)
