, trading AS (
    SELECT store_id, greatest(first_bill_date, DATE '2025-06-28') AS lo, least(coalesce(last_bill_date, DATE '2026-06-28'), DATE '2026-06-28') AS hi
    FROM stores WHERE first_bill_date <= DATE '2026-06-28' AND (last_bill_date IS NULL OR last_bill_date >= DATE '2025-06-28')
)
, daily AS (
    SELECT c.store_id, c.sale_date AS day_date, CASE WHEN isodow(c.sale_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, sum(c.line_amount) AS t
    FROM clean_sales c JOIN trading r ON r.store_id = c.store_id AND c.sale_date BETWEEN r.lo AND r.hi
    WHERE c.sale_date < DATE '2026-06-28'
    GROUP BY 1, 2, 3
)
, last30 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, day_type ORDER BY day_date DESC) AS k FROM daily) WHERE k <= 30
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, day_type ORDER BY t) AS rn, count(*) OVER (PARTITION BY store_id, day_type) AS n FROM last30)
, q AS (
    SELECT store_id, day_type, max(t) FILTER (WHERE rn = CAST(ceil(n * 0.25) AS BIGINT)) AS q1, max(t) FILTER (WHERE rn = CAST(ceil(n * 0.75) AS BIGINT)) AS q3
    FROM ranked GROUP BY 1, 2
)
, kept AS (
    SELECT l.*, row_number() OVER (PARTITION BY l.store_id, l.day_type ORDER BY l.day_date DESC) AS r2
    FROM last30 l JOIN q USING (store_id, day_type)
    WHERE l.t BETWEEN q.q1 - 3 * (q.q3 - q.q1) AND q.q3 + 3 * (q.q3 - q.q1)
)
SELECT store_id, day_type, avg(CAST(t AS DOUBLE)) FILTER (WHERE r2 <= 3) AS mean_3, avg(CAST(t AS DOUBLE)) FILTER (WHERE r2 <= 7) AS mean_7
FROM kept GROUP BY 1, 2
