, amounts AS (
    SELECT store_id, product_id, color_code, CAST(sum(line_amount) AS DECIMAL(28,2)) AS amount_14d
    FROM clean_sales WHERE sale_date > DATE '2026-06-14' AND sale_date <= DATE '2026-06-28'
    GROUP BY 1, 2, 3
)
, ranked AS (
    SELECT a.*,
           (SELECT sum(b.amount_14d) FROM amounts b WHERE b.store_id = a.store_id AND b.amount_14d >= a.amount_14d) AS running,
           (SELECT sum(b.amount_14d) FROM amounts b WHERE b.store_id = a.store_id) AS total,
           (SELECT bool_and(b.amount_14d = 0) FROM amounts b WHERE b.store_id = a.store_id) AS all_zero,
           1 + (SELECT count(*) FROM amounts b WHERE b.store_id = a.store_id AND b.amount_14d > a.amount_14d) AS rnk
    FROM amounts a
)
SELECT store_id, product_id, color_code, amount_14d, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE running <= 0.7 * total OR all_zero
