SELECT sale_date, store_id, product_id, color_code, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(line_amount) AS DECIMAL(28,2)) AS amount
FROM clean_sales
WHERE sale_date = DATE '2026-06-28'
  AND store_id NOT IN (SELECT store_id FROM stores WHERE store_kind = 'franchise')
GROUP BY 1, 2, 3, 4
