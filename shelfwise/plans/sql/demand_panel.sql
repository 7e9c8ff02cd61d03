, sales AS (SELECT sale_date, store_id, sku_id, sum(qty) AS q FROM clean_sales GROUP BY 1, 2, 3)
SELECT d.snapshot_date AS day_date, d.org_id AS store_id, d.sku_id, d.on_hand_qty AS stock_qty,
       CAST(coalesce(s.q, 0) AS BIGINT) AS sales_qty, CAST(isodow(d.snapshot_date) AS INTEGER) AS weekday,
       d.snapshot_date IN (DATE '2026-06-19', DATE '2026-06-20', DATE '2026-06-21') AS is_holiday
FROM stock_snapshots d
LEFT JOIN sales s ON s.sale_date = d.snapshot_date AND s.store_id = d.org_id AND s.sku_id = d.sku_id
WHERE d.snapshot_kind = 'day_end' AND d.snapshot_date >= DATE '2026-06-03' AND d.snapshot_date < DATE '2026-06-29'
  AND d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
