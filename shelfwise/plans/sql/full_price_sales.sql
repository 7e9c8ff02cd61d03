, fp AS (
    SELECT * FROM clean_sales
    WHERE sale_date <= DATE '2026-06-28' AND qty <> 0 AND tag_price <> 0
      AND CAST(line_amount AS DECIMAL(38,10)) / (qty * tag_price) >= 0.86
)
SELECT store_id, product_id, color_code,
       CAST(coalesce(sum(qty) FILTER (WHERE sale_date = DATE '2026-06-28'), 0) AS BIGINT) AS full_price_qty_day,
       CAST(sum(qty) AS BIGINT) AS full_price_qty_life
FROM fp GROUP BY 1, 2, 3
