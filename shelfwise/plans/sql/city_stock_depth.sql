, av AS (
    SELECT store_id, sku_id, sum(q) AS q FROM (
        SELECT org_id AS store_id, sku_id, on_hand_qty AS q FROM day_end UNION ALL SELECT org_id, sku_id, in_transit_qty FROM in_transit
    ) WHERE store_id IN (SELECT store_id FROM stores WHERE store_kind = 'owned' AND is_open)
      AND sku_id IN (SELECT sku_id FROM sku_master WHERE product_id IN (SELECT product_id FROM season_products))
    GROUP BY 1, 2
)
, per AS (SELECT a.store_id, k.product_id, k.color_code, sum(greatest(a.q, 0)) AS q FROM av a JOIN sku_master k USING (sku_id) GROUP BY 1, 2, 3)
SELECT p.product_id, p.color_code, s.city_id, CAST(sum(p.q) AS BIGINT) AS available_qty, count(*) FILTER (WHERE p.q > 0) AS stocked_stores,
       CAST(sum(p.q) AS DOUBLE) / nullif(count(*) FILTER (WHERE p.q > 0), 0) AS depth
FROM per p JOIN stores s USING (store_id) GROUP BY 1, 2, 3
