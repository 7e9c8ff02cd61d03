SELECT org_id AS store_id, dealer_id, dealer_discount, credit_threshold, available_credit,
       available_credit >= credit_threshold AS qualifies
FROM org_units WHERE org_type = 'store' AND store_kind = 'franchise'
