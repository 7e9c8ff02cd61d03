SELECT move_id, move_date, org_id, sku_id, move_type, signed_qty, signed_amount FROM ledger
