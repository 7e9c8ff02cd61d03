, computed AS (
    SELECT org_id, sku_id, sum(q) AS stock_qty FROM (
        SELECT org_id, sku_id, on_hand_qty AS q FROM stock_snapshots WHERE snapshot_kind = 'month_end' AND snapshot_date = DATE '2026-04-30'
        UNION ALL SELECT org_id, sku_id, signed_qty FROM ledger WHERE move_date > DATE '2026-04-30' AND move_date <= DATE '2026-06-28'
    ) GROUP BY 1, 2
)
, j AS (SELECT c.org_id, c.stock_qty, d.on_hand_qty, d.org_id IS NOT NULL AS matched FROM computed c LEFT JOIN day_end d USING (org_id, sku_id))
SELECT org_id, count(*) AS computed_rows, count(*) FILTER (WHERE matched) AS matched_rows,
       count(*) FILTER (WHERE matched AND stock_qty = on_hand_qty) AS equal_rows,
       CAST(count(*) FILTER (WHERE matched AND stock_qty = on_hand_qty) AS DOUBLE) / nullif(count(*) FILTER (WHERE matched), 0) AS equal_ratio,
       count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       count(*) FILTER (WHERE NOT matched AND stock_qty = 0) AS unmatched_zero_rows,
       CAST(count(*) FILTER (WHERE NOT matched AND stock_qty = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT matched), 0) AS unmatched_zero_ratio
FROM j GROUP BY org_id
