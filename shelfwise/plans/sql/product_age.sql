, firsts AS (
    SELECT k.product_id, k.color_code, min(l.move_date) AS first_date
    FROM ledger l JOIN sku_master k ON k.sku_id = l.sku_id
    WHERE l.move_type IN ('retail', 'replenish_in', 'transfer_in') AND l.move_date <= DATE '2026-06-28'
      AND l.org_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
    GROUP BY 1, 2
)
SELECT product_id, color_code, first_date, CAST(DATE '2026-06-28' - first_date + 1 AS INTEGER) AS days_on_sale,
       CAST(floor((DATE '2026-06-28' - CAST(date_trunc('week', first_date) AS DATE)) / 7) + 1 AS INTEGER) AS week_on_sale
FROM firsts
