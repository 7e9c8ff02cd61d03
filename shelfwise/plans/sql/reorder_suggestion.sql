, fc AS (
    SELECT product_id, color_code, max(qty) AS f FROM current_model
    WHERE output_kind = 'forecast' AND run_date = DATE '2026-06-22' AND receive_org_id IN (SELECT org_id FROM org_units WHERE org_type = 'root')
    GROUP BY 1, 2
)
, lines AS (SELECT order_line_id, any_value(sku_id) AS sku_id, max(order_qty) - max(arrived_qty) AS o FROM reorder_lines GROUP BY 1)
, outstanding AS (SELECT k.product_id, k.color_code, sum(l.o) AS o FROM lines l JOIN sku_master k USING (sku_id) GROUP BY 1, 2)
, j AS (
    SELECT fc.product_id, fc.color_code, fc.f, o.o,
           coalesce(n.warehouse_qty + n.store_qty + n.transit_qty, 0) + greatest(coalesce(o.o, 0), 0) AS supply
    FROM fc LEFT JOIN network n USING (product_id, color_code) LEFT JOIN outstanding o USING (product_id, color_code)
)
SELECT product_id, color_code, f AS forecast_qty, CAST(supply AS BIGINT) AS supply_qty,
       CASE WHEN f IS NOT NULL AND o IS NOT NULL THEN CAST(greatest(0, ceil(f - supply)) AS BIGINT) END AS suggested_qty,
       CASE WHEN f IS NOT NULL AND o IS NOT NULL THEN CAST(greatest(0, ceil(f / 2 - supply)) AS BIGINT) END AS lost_sales_qty
FROM j
