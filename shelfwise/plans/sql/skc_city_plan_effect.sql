SELECT product_id, color_code, city_id, count(*) FILTER (WHERE NOT late) AS before_total, count(*) FILTER (WHERE NOT late AND NOT is_full) AS before_broken,
       count(*) FILTER (WHERE late) AS after_total, count(*) FILTER (WHERE late AND NOT is_full) AS after_broken
FROM size_runs GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE late) > 0
