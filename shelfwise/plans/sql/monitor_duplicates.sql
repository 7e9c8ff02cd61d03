, counts AS (
    SELECT 'receipt_lines' AS table_name, (SELECT count(*) FROM receipt_lines) AS n, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM receipt_lines)) AS d
    UNION ALL SELECT 'stock_moves', (SELECT count(*) FROM stock_moves), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_moves))
    UNION ALL SELECT 'stock_snapshots', (SELECT count(*) FROM stock_snapshots), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshots))
    UNION ALL SELECT 'shipments', (SELECT count(*) FROM shipments), (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments))
    UNION ALL SELECT 'model_outputs', (SELECT count(*) FROM model_outputs), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM model_outputs))
    UNION ALL SELECT 'ops_log', (SELECT count(*) FROM ops_log), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (logged_at) FROM ops_log))
    UNION ALL SELECT 'org_units', (SELECT count(*) FROM org_units), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (updated_at) FROM org_units))
    UNION ALL SELECT 'sku_master', (SELECT count(*) FROM sku_master), (SELECT count(*) FROM (SELECT DISTINCT * FROM sku_master))
    UNION ALL SELECT 'weekly_targets', (SELECT count(*) FROM weekly_targets), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (updated_at) FROM weekly_targets))
    UNION ALL SELECT 'store_rules', (SELECT count(*) FROM store_rules), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM store_rules))
    UNION ALL SELECT 'city_weather', (SELECT count(*) FROM city_weather), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM city_weather))
    UNION ALL SELECT 'reorder_lines', (SELECT count(*) FROM reorder_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM reorder_lines))
)
SELECT table_name, n AS row_count, n - d AS duplicate_rows, n - d > 0 AS has_duplicates FROM counts
