, st AS (
    SELECT d.org_id AS store_id, k.year_id, k.quarter_id, coalesce(k.mictiny_class, k.tiny_class) AS micro_class,
           sum(d.on_hand_qty) AS stock_qty, sum(d.on_hand_qty * k.tag_price) AS stock_tag_value
    FROM day_end d JOIN sku_master k USING (sku_id)
    WHERE d.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
    GROUP BY 1, 2, 3, 4
)
, sa AS (
    SELECT store_id, year_id, quarter_id, micro_class, sum(qty) AS q, sum(line_amount) AS a FROM clean_sales
    WHERE sale_date > DATE '2026-06-21' AND sale_date <= DATE '2026-06-28' GROUP BY 1, 2, 3, 4
)
SELECT st.store_id, st.year_id, st.quarter_id, st.micro_class, CAST(st.stock_qty AS BIGINT) AS stock_qty,
       CAST(st.stock_tag_value AS DECIMAL(28,2)) AS stock_tag_value, CAST(coalesce(sa.q, 0) AS BIGINT) AS qty_7d,
       CAST(coalesce(sa.a, 0) AS DECIMAL(28,2)) AS amount_7d
FROM st LEFT JOIN sa ON sa.store_id = st.store_id AND sa.year_id = st.year_id AND sa.quarter_id = st.quarter_id
     AND sa.micro_class IS NOT DISTINCT FROM st.micro_class
