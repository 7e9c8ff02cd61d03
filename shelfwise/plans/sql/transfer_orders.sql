SELECT s.org_code || '+' || r.org_code || '+20260630' AS refno, m.send_org_id, m.receive_org_id, k.sku_code,
       CAST(sum(m.qty) AS BIGINT) AS qty, DATE '2026-06-30' AS bill_date
FROM current_model m
JOIN org_units s ON s.org_id = m.send_org_id JOIN org_units r ON r.org_id = m.receive_org_id
JOIN sku_master k ON k.sku_id = m.sku_id
WHERE m.output_kind = 'transfer' AND m.run_date = DATE '2026-06-29'
GROUP BY 1, 2, 3, 4
