SELECT a.store_id, a.rating, s.city_id, s.region_id,
       a.actual_mtd / nullif(a.month_target, 0) AS actual_completion, a.target_to_date / nullif(a.month_target, 0) AS expected_completion
FROM attain a LEFT JOIN stores s USING (store_id) WHERE a.rating <> 0
