, lines AS (SELECT order_line_id, any_value(sku_id) AS sku_id, any_value(order_date) AS order_date, max(order_qty) AS oq, max(arrived_qty) AS aq FROM reorder_lines GROUP BY 1)
SELECT sku_id, order_date, CAST(sum(oq) AS BIGINT) AS ordered_qty, CAST(sum(aq) AS BIGINT) AS arrived_qty, CAST(sum(oq) - sum(aq) AS BIGINT) AS outstanding_qty
FROM lines GROUP BY 1, 2
