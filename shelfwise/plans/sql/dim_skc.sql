, sizes AS (SELECT DISTINCT product_id, color_code, size_code, size_name FROM sku_master)
, lists AS (
    SELECT product_id, color_code, CAST(count(DISTINCT size_code) AS INTEGER) AS size_count,
           string_agg(size_name, ',' ORDER BY CAST(size_code AS INTEGER), size_name) AS size_list
    FROM sizes GROUP BY 1, 2
)
SELECT s.product_id, s.color_code, max(color_name) AS color_name, any_value(l.size_count) AS size_count,
       any_value(l.size_list) AS size_list, CAST(count(*) FILTER (WHERE is_active = 'Y') AS INTEGER) AS active_sizes
FROM sku_master s JOIN lists l USING (product_id, color_code)
GROUP BY 1, 2
