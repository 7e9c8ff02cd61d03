SELECT store_id, sku_id,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date = DATE '2026-06-28'), 0) AS BIGINT) AS qty_day,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date > DATE '2026-06-21'), 0) AS BIGINT) AS qty_7d,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date > DATE '2026-06-14'), 0) AS BIGINT) AS qty_14d,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date > DATE '2026-05-29'), 0) AS BIGINT) AS qty_30d,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date > DATE '2026-06-14' AND sale_date <= DATE '2026-06-21'), 0) AS BIGINT) AS qty_prev_7d,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date >= DATE '2026-06-22'), 0) AS BIGINT) AS qty_wtd,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date >= DATE '2026-06-15' AND sale_date < DATE '2026-06-22'), 0) AS BIGINT) AS qty_last_week,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date >= DATE '2026-06-08'), 0) AS BIGINT) AS qty_his,
  CAST(sum(qty) AS BIGINT) AS qty_life,
  CAST(coalesce(sum(line_amount) FILTER (WHERE sale_date > DATE '2026-06-21'), 0) AS DECIMAL(28,2)) AS amount_7d,
  CAST(coalesce(sum(line_amount) FILTER (WHERE sale_date > DATE '2026-06-14'), 0) AS DECIMAL(28,2)) AS amount_14d,
  CAST(sum(line_amount) AS DECIMAL(28,2)) AS amount_life
FROM clean_sales WHERE sale_date <= DATE '2026-06-28'
GROUP BY 1, 2
