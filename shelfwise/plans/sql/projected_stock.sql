, scope_sku AS (SELECT sku_id FROM sku_master WHERE product_id IN (SELECT product_id FROM season_products))
, scope_store AS (SELECT store_id FROM stores WHERE store_kind = 'owned' AND is_open)
, plan AS (SELECT * FROM current_model WHERE run_date = DATE '2026-06-28')
, parts AS (
    SELECT org_id AS store_id, sku_id, on_hand_qty AS av, 0 AS ri, 0 AS ti, 0 AS tout, 0 AS ro FROM day_end
        WHERE org_id IN (SELECT store_id FROM scope_store) AND sku_id IN (SELECT sku_id FROM scope_sku)
    UNION ALL SELECT org_id, sku_id, in_transit_qty, 0, 0, 0, 0 FROM in_transit
        WHERE org_id IN (SELECT store_id FROM scope_store) AND sku_id IN (SELECT sku_id FROM scope_sku)
    UNION ALL SELECT receive_org_id, sku_id, 0, coalesce(qty, 0), 0, 0, 0 FROM plan WHERE output_kind = 'replenish'
    UNION ALL SELECT receive_org_id, sku_id, 0, 0, coalesce(qty, 0), 0, 0 FROM plan WHERE output_kind = 'transfer'
    UNION ALL SELECT send_org_id, sku_id, 0, 0, 0, coalesce(qty, 0), 0 FROM plan WHERE output_kind = 'transfer'
    UNION ALL SELECT send_org_id, sku_id, 0, 0, 0, 0, coalesce(qty, 0) FROM plan WHERE output_kind = 'return'
)
SELECT store_id, sku_id, CAST(sum(av) AS BIGINT) AS available_qty, CAST(sum(ri) AS BIGINT) AS replenish_in,
       CAST(sum(ti) AS BIGINT) AS transfer_in, CAST(sum(tout) AS BIGINT) AS transfer_out, CAST(sum(ro) AS BIGINT) AS return_out,
       CAST(sum(av) + sum(ri) + sum(ti) - sum(tout) - sum(ro) AS BIGINT) AS projected_qty
FROM parts WHERE store_id IN (SELECT store_id FROM stores)
GROUP BY 1, 2
