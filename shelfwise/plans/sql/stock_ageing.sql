, held AS (SELECT org_id, sku_id, on_hand_qty AS held FROM day_end WHERE on_hand_qty > 0)
, arrivals AS (
    SELECT org_id, sku_id, move_date, sum(signed_qty) AS q FROM ledger
    WHERE move_date <= DATE '2026-06-28' AND signed_qty > 0 AND move_type IN ('replenish_in', 'transfer_in', 'return_in', 'purchase_in')
    GROUP BY 1, 2, 3
)
, newer AS (
    SELECT h.*, a.move_date, a.q, coalesce((SELECT sum(b.q) FROM arrivals b WHERE b.org_id = a.org_id AND b.sku_id = a.sku_id AND b.move_date > a.move_date), 0) AS before
    FROM held h JOIN arrivals a USING (org_id, sku_id)
)
, layers AS (
    SELECT org_id, sku_id, move_date AS arrival_date, least(q, held - before) AS qty FROM newer WHERE before < held
    UNION ALL
    SELECT org_id, sku_id, NULL, held - coalesce((SELECT sum(q) FROM arrivals a WHERE a.org_id = h.org_id AND a.sku_id = h.sku_id), 0) FROM held h
)
SELECT l.org_id, l.sku_id, l.arrival_date, DATE '2026-06-28' - l.arrival_date AS age_days, l.qty, CAST(l.qty * k.tag_price AS DECIMAL(28,2)) AS tag_value
FROM layers l LEFT JOIN sku_master k ON k.sku_id = l.sku_id
WHERE l.qty > 0
