SELECT o.org_id, o.org_code, o.org_type = 'store' AS is_store,
       CASE WHEN o.org_type = 'store' THEN o.first_bill_date IS NOT NULL AND o.last_bill_date IS NULL ELSE TRUE END AS is_open,
       s.city_id, s.region_id,
       coalesce(o.store_kind = 'franchise', FALSE) AS is_franchise,
       o.org_type = 'store' AND NOT coalesce(o.store_kind = 'franchise', FALSE) AS is_target_store,
       CASE WHEN o.org_type = 'store' AND o.store_kind = 'owned' THEN o.zone_name END AS zone_name,
       o.is_toc, o.dealer_id
FROM org_units o LEFT JOIN stores s ON o.org_id = s.store_id
WHERE o.org_type IN ('store', 'warehouse')
