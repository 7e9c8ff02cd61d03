, trend AS (SELECT product_id, color_code, sum(qty) FILTER (WHERE sale_date > DATE '2026-06-21') AS q7, sum(qty) AS ql
            FROM clean_sales WHERE sale_date <= DATE '2026-06-28' GROUP BY 1, 2)
SELECT m.product_id, m.color_code, m.receive_org_id AS org_id,
       m.forecast.two_week_low AS two_week_low, m.forecast.two_week_high AS two_week_high,
       m.forecast.four_week_low AS four_week_low, m.forecast.four_week_high AS four_week_high,
       m.forecast.life_low AS life_low, m.forecast.life_high AS life_high,
       CAST(coalesce(t.q7, 0) AS BIGINT) AS qty_7d, CAST(coalesce(t.ql, 0) AS BIGINT) AS qty_life
FROM current_model m LEFT JOIN trend t USING (product_id, color_code)
WHERE m.output_kind = 'forecast' AND m.run_date = DATE '2026-06-22'
