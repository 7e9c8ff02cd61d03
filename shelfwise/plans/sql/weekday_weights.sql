SELECT org_id, org_level, CAST(weekday AS INTEGER) AS weekday, weight FROM weights
