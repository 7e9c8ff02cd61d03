, t AS (
    SELECT o.org_id, o.org_type, o.org_code, o.org_name,
           p1.org_id AS p1_id, p1.org_type AS p1_type, p1.org_code AS p1_code, p1.org_name AS p1_name,
           p2.org_id AS p2_id, p2.org_type AS p2_type, p2.org_code AS p2_code, p2.org_name AS p2_name,
           p3.org_id AS p3_id, p3.org_type AS p3_type, p3.org_code AS p3_code, p3.org_name AS p3_name
    FROM org_units o LEFT JOIN org_units p1 ON p1.org_id = o.parent_id LEFT JOIN org_units p2 ON p2.org_id = p1.parent_id
    LEFT JOIN org_units p3 ON p3.org_id = p2.parent_id
)
SELECT org_id, org_type,
       CAST(CASE org_type WHEN 'store' THEN 1 WHEN 'city' THEN 2 WHEN 'region' THEN 3 WHEN 'root' THEN 4 WHEN 'warehouse' THEN 0 END AS INTEGER) AS level,
       CASE WHEN org_type = 'root' THEN NULL WHEN org_type = 'warehouse' THEN org_code ELSE
           concat_ws(':', CASE WHEN p3_type <> 'root' THEN p3_code END, CASE WHEN p2_type <> 'root' THEN p2_code END,
                          CASE WHEN p1_type <> 'root' THEN p1_code END, org_code) END AS code_path,
       CASE WHEN org_type = 'root' THEN NULL WHEN org_type = 'warehouse' THEN org_name ELSE
           concat_ws(':', CASE WHEN p3_type <> 'root' THEN p3_name END, CASE WHEN p2_type <> 'root' THEN p2_name END,
                          CASE WHEN p1_type <> 'root' THEN p1_name END, org_name) END AS name_path,
       CASE WHEN org_type = 'warehouse' THEN NULL WHEN org_type = 'region' THEN org_id WHEN p1_type = 'region' THEN p1_id
            WHEN p2_type = 'region' THEN p2_id WHEN p3_type = 'region' THEN p3_id END AS region_id,
       CASE WHEN org_type = 'warehouse' THEN NULL WHEN org_type = 'city' THEN org_id WHEN p1_type = 'city' THEN p1_id
            WHEN p2_type = 'city' THEN p2_id WHEN p3_type = 'city' THEN p3_id END AS city_id
FROM t
