, rows AS (SELECT r.*, k.product_id, k.color_code FROM reorder_lines r JOIN sku_master k USING (sku_id) WHERE r.expected_arrive_date IS NOT NULL)
, ordered AS (
    SELECT product_id, color_code, expected_arrive_date, sum(q) AS order_qty FROM (
        SELECT product_id, color_code, expected_arrive_date, order_line_id, max(order_qty) AS q FROM rows GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2, 3
)
SELECT r.product_id, r.color_code, r.expected_arrive_date, CAST(sum(r.expected_arrive_qty) AS BIGINT) AS expected_qty,
       CAST(coalesce(sum(r.actual_arrive_qty), 0) AS BIGINT) AS actual_qty, CAST(any_value(o.order_qty) AS BIGINT) AS order_qty,
       min(r.order_date) AS first_order_date
FROM rows r JOIN ordered o USING (product_id, color_code, expected_arrive_date)
GROUP BY 1, 2, 3
