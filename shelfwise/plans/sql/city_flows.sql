SELECT m.product_id, m.color_code, m.output_kind AS move_kind, ss.city_id AS send_city_id, rs.city_id AS receive_city_id,
       CAST(sum(coalesce(m.qty, 0)) AS BIGINT) AS qty
FROM current_model m
LEFT JOIN stores ss ON ss.store_id = m.send_org_id LEFT JOIN stores rs ON rs.store_id = m.receive_org_id
WHERE m.output_kind IN ('replenish', 'transfer') AND m.run_date = DATE '2026-06-28'
GROUP BY 1, 2, 3, 4, 5
