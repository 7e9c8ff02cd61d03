, classes AS (SELECT DISTINCT product_id, color_code, label, stage FROM current_model WHERE output_kind = 'skc_class' AND run_date = DATE '2026-06-22')
, life AS (SELECT product_id, color_code, sum(qty) AS q FROM clean_sales WHERE sale_date <= DATE '2026-06-28' GROUP BY 1, 2)
, seasons AS (SELECT DISTINCT product_id, year_id, quarter_id FROM sku_master)
, g AS (
    SELECT s.year_id, s.quarter_id, c.label, c.stage, count(*) AS skc_count, CAST(coalesce(sum(l.q), 0) AS BIGINT) AS qty_life
    FROM classes c JOIN seasons s USING (product_id) LEFT JOIN life l USING (product_id, color_code)
    GROUP BY 1, 2, 3, 4
)
SELECT *, CAST(qty_life AS DOUBLE) / nullif(sum(qty_life) OVER (PARTITION BY year_id, quarter_id), 0) AS share FROM g
