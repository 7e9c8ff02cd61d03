, known AS (
    SELECT 'before' AS side, * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM receipt_lines WHERE loaded_at < TIMESTAMPTZ '2026-06-22 00:00:00+00')
    UNION ALL SELECT 'after', * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM receipt_lines)
)
, days AS (
    SELECT CAST(try_strptime(bill_date, '%Y%m%d') AS DATE) AS sale_date, store_id,
           CAST(coalesce(sum(qty) FILTER (WHERE side = 'before'), 0) AS BIGINT) AS qty_before, CAST(coalesce(sum(qty) FILTER (WHERE side = 'after'), 0) AS BIGINT) AS qty_after,
           coalesce(sum(line_amount) FILTER (WHERE side = 'before'), 0) AS amount_before, coalesce(sum(line_amount) FILTER (WHERE side = 'after'), 0) AS amount_after
    FROM known
    WHERE rn = 1 AND status = 'submitted' AND is_active = 'Y' AND sku_id IN (SELECT sku_id FROM sku_master)
      AND store_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
    GROUP BY 1, 2
)
SELECT * FROM days WHERE sale_date < DATE '2026-06-22' AND (qty_before <> qty_after OR amount_before <> amount_after)
