SELECT store_id, region_code, zone_name, city_code, store_code,
       CAST(rank() OVER (ORDER BY region_code NULLS LAST, zone_name NULLS LAST,
                                  city_code NULLS LAST, store_code NULLS LAST) AS INTEGER) AS display_rank
FROM stores
