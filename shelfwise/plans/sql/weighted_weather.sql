, chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id, weather_date
                                     ORDER BY CASE WHEN source = 'history' THEN 0 ELSE 1 END, fetched_at DESC) AS rn
        FROM city_weather WHERE weather_date BETWEEN DATE '2026-06-28' AND DATE '2026-07-05') WHERE rn = 1
)
, hours AS (
    SELECT city_id, weather_date, CAST(h - 1 AS INTEGER) AS hour, temp_by_hour[h] AS temperature, precip_by_hour[h] AS precipitation
    FROM chosen, range(1, greatest(len(temp_by_hour), len(precip_by_hour)) + 1) AS r(h)
)
, prof AS (SELECT p.*, s.city_id FROM profile p JOIN stores s USING (store_id))
, dated AS (SELECT DISTINCT p.store_id, h.weather_date FROM prof p JOIN hours h ON h.city_id = p.city_id)
, cells AS (
    SELECT p.store_id, h.weather_date,
           sum(p.share * h.temperature) AS t, sum(p.share * h.precipitation) AS pr,
           count(*) FILTER (WHERE p.share IS NOT NULL AND h.temperature IS NOT NULL) AS nt,
           count(*) FILTER (WHERE p.share IS NOT NULL AND h.precipitation IS NOT NULL) AS np
    FROM prof p JOIN hours h ON h.city_id = p.city_id AND h.hour = p.hour
    GROUP BY 1, 2
)
SELECT d.store_id, d.weather_date, CASE WHEN c.nt = 24 THEN c.t END AS temp_weighted, CASE WHEN c.np = 24 THEN c.pr END AS precip_weighted
FROM dated d LEFT JOIN cells c USING (store_id, weather_date)
