, st AS (SELECT org_id AS store_id, sum(on_hand_qty) AS stock_qty FROM day_end GROUP BY 1)
, br AS (SELECT store_id, CAST(count(*) FILTER (WHERE NOT is_full) AS DOUBLE) / count(*) AS broken_rate FROM flags_d GROUP BY 1)
, amounts AS (
    SELECT store_id, product_id, color_code, sum(line_amount) AS a FROM clean_sales
    WHERE sale_date > DATE '2026-06-14' AND sale_date <= DATE '2026-06-28' GROUP BY 1, 2, 3
)
, best AS (
    SELECT * FROM (
        SELECT *, sum(a) OVER (PARTITION BY store_id ORDER BY a DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
               sum(a) OVER (PARTITION BY store_id) AS total, bool_and(a = 0) OVER (PARTITION BY store_id) AS all_zero
        FROM amounts) WHERE running <= 0.7 * total OR all_zero
)
, bb AS (SELECT f.store_id, CAST(count(*) FILTER (WHERE NOT f.is_full) AS DOUBLE) / count(*) AS best_broken_rate FROM flags_d f JOIN best USING (store_id, product_id, color_code) GROUP BY 1)
, sa AS (
    SELECT store_id, sum(qty) FILTER (WHERE sale_date > DATE '2026-06-14' AND sale_date <= DATE '2026-06-28') AS q14,
           sum(qty) FILTER (WHERE sale_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-21') AS lw
    FROM clean_sales GROUP BY 1
)
SELECT a.store_id, a.rating, CAST(st.stock_qty AS BIGINT) AS stock_qty, br.broken_rate, bb.best_broken_rate,
       CAST(coalesce(sa.q14, 0) AS BIGINT) AS qty_14d,
       CASE WHEN coalesce(sa.lw, 0) > 0 THEN CAST(st.stock_qty AS DOUBLE) / sa.lw END AS weeks_of_cover
FROM attain a JOIN st USING (store_id) LEFT JOIN br USING (store_id) LEFT JOIN bb USING (store_id) LEFT JOIN sa USING (store_id)
