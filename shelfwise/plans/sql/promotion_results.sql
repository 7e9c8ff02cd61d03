, dated AS (
    SELECT promo_id, all_stores, product_list, store_list, CAST(try_strptime(begin_date, '%Y%m%d') AS DATE) AS b, CAST(try_strptime(end_date, '%Y%m%d') AS DATE) AS e
    FROM promotions
    WHERE status = 'submitted' AND is_active = 'Y' AND regexp_full_match(begin_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
)
, periods AS (SELECT *, least(e, DATE '2026-06-28') AS last_day FROM dated WHERE b <= DATE '2026-06-28' AND e >= b)
, known AS (SELECT DISTINCT product_id FROM sku_master WHERE brand = 'Main line' AND year_id >= 2015)
, covered AS (
    SELECT p.promo_id, p.b, s.*
    FROM periods p JOIN clean_sales s
      ON list_contains(p.product_list, s.product_id) AND (p.all_stores = 'Y' OR list_contains(p.store_list, s.store_id))
     AND s.sale_date BETWEEN p.b - CAST(p.last_day - p.b + 1 AS INTEGER) AND p.last_day
    WHERE s.product_id IN (SELECT product_id FROM known)
)
, sums AS (
    SELECT p.promo_id, p.b AS begin_date, p.last_day, CAST(coalesce(sum(qty) FILTER (WHERE sale_date >= c.b), 0) AS BIGINT) AS qty,
           coalesce(sum(line_amount) FILTER (WHERE sale_date >= c.b), 0) AS amount, coalesce(sum(discount_amount) FILTER (WHERE sale_date >= c.b), 0) AS discount_amount,
           CAST(coalesce(sum(qty) FILTER (WHERE sale_date < c.b), 0) AS BIGINT) AS qty_before, coalesce(sum(line_amount) FILTER (WHERE sale_date < c.b), 0) AS amount_before
    FROM periods p LEFT JOIN covered c USING (promo_id) GROUP BY 1, 2, 3
)
SELECT *, CAST(amount - amount_before AS DOUBLE) / nullif(CAST(amount_before AS DOUBLE), 0) AS growth FROM sums
