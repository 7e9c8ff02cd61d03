, per AS (
    SELECT year_id, quarter_id, tiny_class, band, store_id, sum(qty) AS net
    FROM clean_sales WHERE sale_date > DATE '2026-06-21' AND sale_date <= DATE '2026-06-28'
    GROUP BY 1, 2, 3, 4, 5
)
SELECT year_id, quarter_id, tiny_class, band, count(*) FILTER (WHERE net > 0) AS selling_stores FROM per GROUP BY 1, 2, 3, 4
