, ex AS (SELECT subject AS refno, day_date, status, message, logged_at FROM ops_log WHERE log_kind = 'export')
, newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY refno ORDER BY logged_at DESC) AS rn FROM ex) WHERE rn = 1
)
SELECT n.refno, n.day_date, n.status, n.message, n.logged_at,
       CAST((SELECT count(*) FROM ex e WHERE e.refno = n.refno) AS INTEGER) AS attempts
FROM newest n
