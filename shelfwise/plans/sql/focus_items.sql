, amounts AS (
    SELECT store_id, product_id, color_code, sum(line_amount) AS a, sum(qty) AS q FROM clean_sales
    WHERE sale_date > DATE '2026-06-14' AND sale_date <= DATE '2026-06-28' GROUP BY 1, 2, 3
)
, best AS (
    SELECT * FROM (
        SELECT *, sum(a) OVER (PARTITION BY store_id ORDER BY a DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
               sum(a) OVER (PARTITION BY store_id) AS total, bool_and(a = 0) OVER (PARTITION BY store_id) AS all_zero,
               rank() OVER (PARTITION BY store_id ORDER BY a DESC) AS rnk
        FROM amounts) WHERE running <= 0.7 * total OR all_zero
)
, onhand AS (
    SELECT d.org_id AS store_id, k.product_id, k.color_code, sum(d.on_hand_qty) AS stock_qty
    FROM day_end d JOIN stores t ON t.store_id = d.org_id AND t.store_kind = 'owned' AND t.is_open
    JOIN sku_master k ON k.sku_id = d.sku_id AND k.product_id IN (SELECT product_id FROM season_products)
    GROUP BY 1, 2, 3
)
SELECT b.store_id, b.product_id, b.color_code, a.rating, CAST(b.rnk AS INTEGER) AS rank, CAST(coalesce(b.q, 0) AS BIGINT) AS qty_14d,
       CAST(o.stock_qty AS BIGINT) AS stock_qty, f.is_full, s.sell_through, k.broken_rate
FROM best b JOIN attain a ON a.store_id = b.store_id AND a.rating <> 0
LEFT JOIN onhand o ON o.store_id = b.store_id AND o.product_id = b.product_id AND o.color_code = b.color_code
LEFT JOIN flags_d f ON f.store_id = b.store_id AND f.product_id = b.product_id AND f.color_code = b.color_code
LEFT JOIN sell s ON s.product_id = b.product_id AND s.color_code = b.color_code
LEFT JOIN skc_broken k ON k.product_id = b.product_id AND k.color_code = b.color_code
