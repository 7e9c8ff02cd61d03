SELECT DATE '2026-06-29' AS day_date, org_id AS store_id, store_kind
FROM org_units
WHERE org_type = 'store' AND length(delivery_mask) >= 1
  AND ((store_kind = 'owned' AND substr(delivery_mask, 1, 1) = 'N')
    OR (store_kind = 'franchise' AND substr(delivery_mask, 1, 1) = 'Y' AND available_credit >= credit_threshold))
