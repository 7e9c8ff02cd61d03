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
SELECT f.store_id, count(*) AS best_stocked, count(*) FILTER (WHERE NOT f.is_full) AS best_broken,
       CAST(count(*) FILTER (WHERE NOT f.is_full) AS DOUBLE) / count(*) AS best_broken_rate
FROM flags_d f JOIN best b USING (store_id, product_id, color_code) GROUP BY f.store_id
