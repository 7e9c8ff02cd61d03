SELECT product_id, max(product_code) AS product_code, max(product_name) AS product_name,
       max(year_id) AS year_id, max(quarter_id) AS quarter_id, max(big_class) AS big_class,
       max(tiny_class) AS tiny_class, max(coalesce(mictiny_class, tiny_class)) AS mictiny_class,
       max(band) AS band, max(tag_price) AS tag_price, max(otb_qty) AS otb_qty,
       CAST(count(*) AS INTEGER) AS sku_count, CAST(count(DISTINCT color_code) AS INTEGER) AS skc_count
FROM sku_master WHERE brand = 'Main line' AND year_id >= 2015
GROUP BY product_id
