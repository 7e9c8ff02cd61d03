SELECT year_id, quarter_id, tiny_class,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date > DATE '2026-06-21'), 0) AS BIGINT) AS qty_7d,
  CAST(coalesce(sum(line_amount) FILTER (WHERE sale_date > DATE '2026-06-21'), 0) AS DECIMAL(28,2)) AS amount_7d,
  CAST(sum(qty) AS BIGINT) AS qty_life,
  CAST(sum(line_amount) AS DECIMAL(28,2)) AS amount_life,
  CAST(sum(qty * tag_price) AS DECIMAL(28,2)) AS tag_value_life
FROM clean_sales WHERE sale_date <= DATE '2026-06-28'
GROUP BY 1, 2, 3
