SELECT DISTINCT store_id,
       CASE WHEN store_status = 'in_only' THEN '0' ELSE '1' END AS not_in,
       CASE WHEN store_status = 'out_only' THEN '0' ELSE '1' END AS not_out,
       DATE '2026-06-29' AS decision_date
FROM store_rules
WHERE rule_kind = 'move' AND effective = 'true' AND store_status IN ('in_only', 'out_only', 'no_move')
  AND start_date <= DATE '2026-06-29' AND (end_date IS NULL OR end_date > DATE '2026-06-28')
  AND store_id IN (SELECT org_id FROM org_units WHERE org_type = 'store')
