, attrs AS (SELECT DISTINCT product_id, year_id, quarter_id FROM sku_master WHERE product_id IN (SELECT product_id FROM season_products))
, sold AS (SELECT a.year_id, a.quarter_id, sum(s.sold) AS sold FROM sold_life s JOIN attrs a USING (product_id) GROUP BY 1, 2)
, net AS (SELECT a.year_id, a.quarter_id, sum(store_qty) AS st, sum(transit_qty) AS tr, sum(warehouse_qty) AS wh FROM network n JOIN attrs a USING (product_id) GROUP BY 1, 2)
, fl AS (SELECT a.year_id, a.quarter_id, count(*) AS n, count(*) FILTER (WHERE NOT is_full) AS b FROM flags_d f JOIN attrs a USING (product_id) GROUP BY 1, 2)
, comp AS (
    SELECT (sum(ytd) - sum(prior)) / nullif(sum(prior), 0) AS g FROM (
        SELECT s.store_id,
               CAST(coalesce(sum(c.line_amount) FILTER (WHERE c.sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-28'), 0) AS DOUBLE) AS ytd,
               CAST(coalesce(sum(c.line_amount) FILTER (WHERE c.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-29'), 0) AS DOUBLE) AS prior
        FROM stores s LEFT JOIN clean_sales c ON c.store_id = s.store_id
        WHERE s.comp_since <= DATE '2026-06-28' AND s.first_bill_date IS NOT NULL AND s.last_bill_date IS NULL
        GROUP BY 1)
)
SELECT g.year_id, g.quarter_id, CAST(coalesce(sold, 0) AS BIGINT) AS sold_qty, CAST(coalesce(st, 0) AS BIGINT) AS store_qty,
       CAST(coalesce(tr, 0) AS BIGINT) AS transit_qty, CAST(coalesce(wh, 0) AS BIGINT) AS warehouse_qty,
       coalesce(CAST(coalesce(sold, 0) AS DOUBLE) / nullif(coalesce(sold, 0) + coalesce(st, 0) + coalesce(tr, 0) + coalesce(wh, 0), 0), 0) AS sell_through,
       coalesce(CAST(b AS DOUBLE) / nullif(n, 0), 0) AS broken_rate, (SELECT g FROM comp) AS comp_growth
FROM (SELECT DISTINCT year_id, quarter_id FROM attrs) g
LEFT JOIN sold USING (year_id, quarter_id) LEFT JOIN net USING (year_id, quarter_id) LEFT JOIN fl USING (year_id, quarter_id)
