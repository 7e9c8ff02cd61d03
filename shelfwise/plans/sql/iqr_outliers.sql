, trading AS (
    SELECT store_id, greatest(first_bill_date, DATE '2025-06-28') AS lo, least(coalesce(last_bill_date, DATE '2026-06-28'), DATE '2026-06-28') AS hi
    FROM stores WHERE first_bill_date <= DATE '2026-06-28' AND (last_bill_date IS NULL OR last_bill_date >= DATE '2025-06-28')
)
, daily AS (
    SELECT c.store_id, c.sale_date AS day_date, CASE WHEN isodow(c.sale_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
           sum(c.line_amount) AS turnover
    FROM clean_sales c JOIN trading t ON t.store_id = c.store_id AND c.sale_date BETWEEN t.lo AND t.hi
    GROUP BY 1, 2, 3
)
, ranked AS (
    SELECT store_id, day_type, turnover,
           row_number() OVER (PARTITION BY store_id, day_type ORDER BY turnover) AS rn,
           count(*) OVER (PARTITION BY store_id, day_type) AS n
    FROM daily
)
, q AS (
    SELECT store_id, day_type,
           max(turnover) FILTER (WHERE rn = CAST(ceil(n * 0.25) AS BIGINT)) AS q1,
           max(turnover) FILTER (WHERE rn = CAST(ceil(n * 0.75) AS BIGINT)) AS q3
    FROM ranked GROUP BY 1, 2
)
SELECT d.store_id, d.day_type, d.day_date, CAST(d.turnover AS DECIMAL(28,2)) AS turnover, CAST(q.q1 AS DECIMAL(28,2)) AS q1, CAST(q.q3 AS DECIMAL(28,2)) AS q3
FROM daily d JOIN q USING (store_id, day_type)
WHERE d.turnover BETWEEN q.q1 - 3 * (q.q3 - q.q1) AND q.q3 + 3 * (q.q3 - q.q1)
