SELECT line_id, doc_no, move_kind, sku_id, send_org_id, receive_org_id, send_qty, receive_qty, send_date, receive_date
FROM shipments WHERE status = 'submitted'
