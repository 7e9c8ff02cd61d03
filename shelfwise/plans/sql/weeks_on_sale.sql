, firsts AS (
    SELECT product_id, color_code, min(sale_date) AS first_sale_date FROM clean_sales
    WHERE sale_date <= DATE '2026-06-28' AND store_id IN (SELECT store_id FROM stores WHERE store_kind = 'owned')
    GROUP BY 1, 2
)
SELECT product_id, color_code, first_sale_date,
       CAST(floor((DATE '2026-06-28' - CAST(date_trunc('week', first_sale_date) AS DATE)) / 7) + 1 AS INTEGER) AS week_on_sale
FROM firsts
