WITH entries AS (
    SELECT 'keyword_map' AS map_name, snapshot_month, most_search AS map_key, to_json(m)::VARCHAR AS content
    FROM keyword_map m
    UNION ALL SELECT 'user_map', snapshot_month, userid, to_json(m)::VARCHAR FROM user_map m
    UNION ALL SELECT 'region_map', snapshot_month, location, to_json(m)::VARCHAR FROM region_map m
)
SELECT map_name, snapshot_month, map_key, count(*) AS row_count, count(DISTINCT content) AS variants,
       CASE WHEN map_key IS NULL THEN 'null_key' WHEN variants > 1 THEN 'conflict' ELSE 'repeat' END AS problem
FROM entries GROUP BY map_name, snapshot_month, map_key HAVING map_key IS NULL OR row_count > 1
