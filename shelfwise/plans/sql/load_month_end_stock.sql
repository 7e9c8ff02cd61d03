SELECT snapshot_date AS stock_date, org_id, sku_id, on_hand_qty AS stock_qty, stock_cost AS stock_amount,
       CASE WHEN on_hand_qty <> 0 AND stock_cost IS NOT NULL
            THEN CAST(round(CAST(stock_cost AS DECIMAL(38,10)) / on_hand_qty, 2) AS DECIMAL(18,2)) END AS unit_cost
FROM stock_snapshots WHERE snapshot_kind = 'month_end'
