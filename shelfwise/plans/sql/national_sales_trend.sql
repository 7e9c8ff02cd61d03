SELECT product_id, color_code, min(sale_date) AS first_sale_date,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date = DATE '2026-06-28'), 0) AS BIGINT) AS qty_day,
  CAST(sum(qty) AS BIGINT) AS qty_life,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date > DATE '2026-06-21'), 0) AS BIGINT) AS qty_7d,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date >= DATE '2026-06-22'), 0) AS BIGINT) AS qty_wtd,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-21'), 0) AS BIGINT) AS qty_w1,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date BETWEEN DATE '2026-06-08' AND DATE '2026-06-14'), 0) AS BIGINT) AS qty_w2,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-07'), 0) AS BIGINT) AS qty_w3,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'), 0) AS BIGINT) AS qty_w4,
  CAST(coalesce(sum(qty) FILTER (WHERE sale_date BETWEEN DATE '2026-05-18' AND DATE '2026-05-24'), 0) AS BIGINT) AS qty_w5,
  CAST(sum(qty * tag_price) AS DECIMAL(28,2)) AS tag_value_life,
  CAST(coalesce(sum(line_amount) FILTER (WHERE tag_price > 0 AND unit_price >= 0.86 * tag_price), 0) AS DECIMAL(28,2)) AS full_price_amount
FROM clean_sales WHERE sale_date <= DATE '2026-06-28'
GROUP BY 1, 2
