, baskets AS (
    SELECT DISTINCT receipt_id, product_id, color_code FROM clean_sales
    WHERE qty > 0 AND sale_date > DATE '2026-06-14' AND sale_date <= DATE '2026-06-28'
)
, pairs AS (
    SELECT a.product_id, a.color_code, b.product_id AS partner_product_id, b.color_code AS partner_color_code, count(*) AS shared_orders
    FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id
     AND (a.product_id <> b.product_id OR a.color_code <> b.color_code)
    WHERE a.product_id IN (SELECT product_id FROM season_products)
    GROUP BY 1, 2, 3, 4
)
SELECT *, sum(shared_orders) OVER (PARTITION BY product_id, color_code) AS partner_total FROM pairs
