SELECT d.org_id, s.product_id, s.color_code,
       CAST(sum(coalesce(d.in_transit_qty, 0)) AS BIGINT) AS in_transit_qty,
       CAST(sum(coalesce(d.on_order_qty, 0)) AS BIGINT) AS on_order_qty,
       CAST(sum(coalesce(d.allocatable_qty, 0)) AS BIGINT) AS free_qty
FROM day_end d JOIN sku_master s USING (sku_id)
GROUP BY 1, 2, 3
