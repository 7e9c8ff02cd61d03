SELECT output_id, run_date, output_kind, sku_id, product_id, color_code, send_org_id, receive_org_id, qty, send_date, arrive_date,
       forecast.two_week_low AS two_week_low, forecast.two_week_high AS two_week_high,
       forecast.four_week_low AS four_week_low, forecast.four_week_high AS four_week_high,
       forecast.life_low AS life_low, forecast.life_high AS life_high, label, stage, created_at
FROM current_model
