SELECT store_id, count(*) AS stocked_skcs, count(*) FILTER (WHERE NOT is_full) AS broken_skcs,
       CAST(count(*) FILTER (WHERE NOT is_full) AS DOUBLE) / count(*) AS broken_rate
FROM flags_d GROUP BY store_id
