SELECT day_date, org_id, any_value(org_level) AS org_level, sum(target_amount) AS target_amount FROM daily_target GROUP BY 1, 2
