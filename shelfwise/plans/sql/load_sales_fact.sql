SELECT line_id, receipt_id, store_id, sku_id, sale_date, qty, unit_price, line_amount, tag_price, list_amount, discount_amount
FROM clean_sales
