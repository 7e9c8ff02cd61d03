, skc AS (SELECT product_id, color_code, any_value(otb_qty) AS otb_qty, any_value(year_id) AS y, any_value(quarter_id) AS q, any_value(tiny_class) AS c
          FROM sku_master WHERE otb_qty IS NOT NULL GROUP BY 1, 2)
SELECT product_id, color_code, otb_qty,
       CAST(rank() OVER (PARTITION BY y, q ORDER BY otb_qty DESC) AS INTEGER) AS season_rank,
       CAST(rank() OVER (PARTITION BY y, q, c ORDER BY otb_qty DESC) AS INTEGER) AS class_rank
FROM skc
