SELECT product_id, color_code, CAST(sold_qty AS BIGINT) AS sold_qty, CAST(inventory_qty AS BIGINT) AS inventory_qty, sell_through, shipped_sell_through FROM sell
