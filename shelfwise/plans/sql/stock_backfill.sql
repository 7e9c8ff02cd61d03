, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-06-01', DATE '2026-06-29', INTERVAL 1 DAY) r(d))
, anchored AS (SELECT d, CAST(date_trunc('month', d) - INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS a FROM days)
, parts AS (
    SELECT x.d, s.org_id, s.sku_id, s.on_hand_qty AS q
    FROM anchored x JOIN stock_snapshots s ON s.snapshot_kind = 'month_end' AND s.snapshot_date = x.a
    UNION ALL
    SELECT x.d, l.org_id, l.sku_id, l.signed_qty
    FROM anchored x JOIN ledger l ON l.move_date > x.a AND l.move_date <= x.d
)
SELECT d AS stock_date, org_id, sku_id, CAST(sum(q) AS BIGINT) AS stock_qty FROM parts GROUP BY 1, 2, 3
