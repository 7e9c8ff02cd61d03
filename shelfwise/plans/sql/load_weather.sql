, chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id, weather_date
                                     ORDER BY CASE WHEN source = 'history' THEN 0 ELSE 1 END, fetched_at DESC) AS rn
        FROM city_weather) WHERE rn = 1
)
SELECT city_id, weather_date, CAST(h - 1 AS INTEGER) AS hour, temp_by_hour[h] AS temperature, precip_by_hour[h] AS precipitation, source
FROM chosen, range(1, greatest(len(temp_by_hour), len(precip_by_hour)) + 1) AS r(h)
