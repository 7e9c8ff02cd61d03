, parts AS (
    SELECT org_id, sku_id, on_hand_qty AS q FROM stock_snapshots WHERE snapshot_kind = 'month_end' AND snapshot_date = DATE '2026-04-30'
    UNION ALL
    SELECT org_id, sku_id, signed_qty FROM ledger WHERE move_date > DATE '2026-04-30' AND move_date <= DATE '2026-06-28'
)
SELECT DATE '2026-06-28' AS stock_date, org_id, sku_id, CAST(sum(q) AS BIGINT) AS stock_qty FROM parts GROUP BY org_id, sku_id
