, comp AS (SELECT store_id FROM stores WHERE comp_since <= DATE '2026-06-28' AND first_bill_date IS NOT NULL AND last_bill_date IS NULL)
, amounts AS (
    SELECT store_id,
           coalesce(sum(line_amount) FILTER (WHERE sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-28'), 0) AS ytd,
           coalesce(sum(line_amount) FILTER (WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-29'), 0) AS prior
    FROM clean_sales GROUP BY store_id
)
SELECT c.store_id, DATE '2025-06-29' AS prior_date,
       CAST(coalesce(a.ytd, 0) AS DECIMAL(28,2)) AS amount_ytd, CAST(coalesce(a.prior, 0) AS DECIMAL(28,2)) AS amount_prior,
       CAST(coalesce(a.ytd, 0) - coalesce(a.prior, 0) AS DOUBLE) / nullif(CAST(coalesce(a.prior, 0) AS DOUBLE), 0) AS growth
FROM comp c LEFT JOIN amounts a USING (store_id)
