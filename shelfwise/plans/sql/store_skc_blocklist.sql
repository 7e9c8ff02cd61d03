, pauses AS (
    SELECT * FROM store_rules
    WHERE rule_kind = 'pause' AND effective = 'true' AND approved = 'Y' AND is_closed = 'N'
      AND start_date < DATE '2026-06-29' AND (end_date IS NULL OR DATE '2026-06-29' < end_date)
)
SELECT DISTINCT p.store_id, k.product_id, k.color_code
FROM pauses p JOIN (SELECT DISTINCT product_id, color_code FROM sku_master) k
  ON (p.product_id IS NULL OR p.product_id = k.product_id) AND (p.color_code IS NULL OR p.color_code = k.color_code)
