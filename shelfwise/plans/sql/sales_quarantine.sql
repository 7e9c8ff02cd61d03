, classified AS (
    SELECT l.*, CASE
        WHEN l.status <> 'submitted' THEN 'status'
        WHEN l.is_active <> 'Y' THEN 'inactive'
        WHEN l.store_id NOT IN (SELECT org_id FROM org_units WHERE org_type = 'store') THEN 'non-store'
        WHEN l.sku_id IS NULL THEN 'null sku'
        WHEN l.sku_id NOT IN (SELECT sku_id FROM sku_master) THEN 'unknown sku' END AS reject_reason
    FROM current_lines l
)
SELECT line_id, receipt_id, store_id, sku_id, bill_date, qty, line_amount, status, is_active, reject_reason
FROM classified WHERE reject_reason IS NOT NULL
