SELECT p.product_id, p.color_code, CAST(CASE WHEN p.pace_class = 'high' THEN 1 ELSE -1 END AS INTEGER) AS flag,
       s.sell_through, b.broken_rate, s.shipped_sell_through
FROM pace p JOIN sell s USING (product_id, color_code) LEFT JOIN skc_broken b USING (product_id, color_code)
WHERE p.pace_class IN ('high', 'low')
