SELECT k.product_id, k.color_code, st.city_id, st.is_toc, CAST(sum(a.q) AS BIGINT) AS available_qty
FROM available_now a JOIN stores st USING (store_id) JOIN sku_master k USING (sku_id)
GROUP BY 1, 2, 3, 4
