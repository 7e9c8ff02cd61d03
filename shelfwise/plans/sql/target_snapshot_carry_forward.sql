, rows AS (
    SELECT snapshot_date, org_id, sku_id, target_qty, target_active FROM stock_snapshots
    WHERE snapshot_kind = 'day_end' AND target_qty IS NOT NULL
      AND snapshot_date <= DATE '2026-06-28' AND snapshot_date >= DATE '2026-06-01'
)
SELECT DATE '2026-06-28' AS stock_date, org_id, sku_id, target_qty, target_active
FROM rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM rows)
