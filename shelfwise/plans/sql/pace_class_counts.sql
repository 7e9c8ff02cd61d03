, groups AS (SELECT DISTINCT year_id, quarter_id, tiny_class FROM pace)
, classes AS (SELECT DISTINCT pace_class FROM pace)
SELECT g.year_id, g.quarter_id, g.tiny_class, c.pace_class,
       (SELECT count(*) FROM pace p WHERE p.year_id IS NOT DISTINCT FROM g.year_id AND p.quarter_id IS NOT DISTINCT FROM g.quarter_id
          AND p.tiny_class IS NOT DISTINCT FROM g.tiny_class AND p.pace_class = c.pace_class) AS skc_count
FROM groups g CROSS JOIN classes c
