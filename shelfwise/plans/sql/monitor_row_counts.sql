, counts AS (
    SELECT 'receipt_lines' AS table_name, DATE '2026-06-28' AS check_date, (SELECT count(*) FROM receipt_lines WHERE bill_date = '20260628') AS row_count
    UNION ALL SELECT 'stock_moves', DATE '2026-06-28', (SELECT count(*) FROM stock_moves WHERE DATE '1970-01-01' + CAST(epoch_us(moved_at) // 86400000000 AS INTEGER) = DATE '2026-06-28')
    UNION ALL SELECT 'stock_snapshots', DATE '2026-06-28', (SELECT count(*) FROM stock_snapshots WHERE snapshot_date = DATE '2026-06-28')
    UNION ALL SELECT 'shipments', DATE '2026-06-28', (SELECT count(*) FROM shipments WHERE send_date = DATE '2026-06-28')
    UNION ALL SELECT 'model_outputs', DATE '2026-06-28', (SELECT count(*) FROM model_outputs WHERE run_date = DATE '2026-06-28')
    UNION ALL SELECT 'reorder_lines', DATE '2026-06-28', (SELECT count(*) FROM reorder_lines WHERE order_date = DATE '2026-06-28')
    UNION ALL SELECT 'ops_log', DATE '2026-06-29', (SELECT count(*) FROM ops_log WHERE day_date = DATE '2026-06-29')
    UNION ALL SELECT 'city_weather', DATE '2026-06-28', (SELECT count(*) FROM city_weather WHERE weather_date = DATE '2026-06-28')
    UNION ALL SELECT 'org_units', NULL, (SELECT count(*) FROM org_units)
    UNION ALL SELECT 'sku_master', NULL, (SELECT count(*) FROM sku_master)
    UNION ALL SELECT 'weekly_targets', NULL, (SELECT count(*) FROM weekly_targets)
    UNION ALL SELECT 'store_rules', NULL, (SELECT count(*) FROM store_rules)
)
SELECT table_name, check_date, row_count, row_count = 0 AS is_empty FROM counts
