, status AS (
    SELECT subject AS refno, arg_max(status, logged_at) AS status, arg_max(day_date, logged_at) AS day_date
    FROM ops_log WHERE log_kind = 'export' GROUP BY subject
)
, lines AS (
    SELECT m.*, s.org_code || '_' || r.org_code || '_' || strftime(m.send_date, '%Y%m%d') AS refno
    FROM current_model m
    JOIN org_units s ON s.org_id = m.send_org_id JOIN org_units r ON r.org_id = m.receive_org_id
    WHERE m.output_kind = 'replenish' AND m.run_date = DATE '2026-06-28'
)
SELECT l.refno, l.output_id, l.sku_id, l.qty, l.send_org_id, l.receive_org_id, l.send_date
FROM lines l JOIN status s ON s.refno = l.refno
WHERE s.day_date = DATE '2026-06-29' AND s.status <> 'success'
