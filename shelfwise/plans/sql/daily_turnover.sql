, trading AS (
    SELECT store_id, greatest(first_bill_date, DATE '2025-06-28') AS lo, least(coalesce(last_bill_date, DATE '2026-06-28'), DATE '2026-06-28') AS hi
    FROM stores WHERE first_bill_date <= DATE '2026-06-28' AND (last_bill_date IS NULL OR last_bill_date >= DATE '2025-06-28')
)
, spine AS (SELECT store_id, CAST(d AS DATE) AS day_date FROM trading, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d) WHERE lo <= hi)
, amounts AS (SELECT store_id, sale_date AS day_date, sum(line_amount) AS t FROM clean_sales GROUP BY 1, 2)
SELECT s.store_id, s.day_date, CASE WHEN isodow(s.day_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(a.t AS DECIMAL(28,2)) AS turnover
FROM spine s LEFT JOIN amounts a USING (store_id, day_date)
