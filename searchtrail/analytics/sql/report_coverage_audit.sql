WITH users AS (
    SELECT folder_month AS snapshot_month, nullif(userid, '') AS userid, count(*) AS searches
           FROM lake_rows GROUP BY ALL
), reported AS (
    SELECT snapshot_month, userid FROM user_map JOIN region_map USING (snapshot_month, location) WHERE location <> ''
)
SELECT snapshot_month AS report_month, userid,
       CASE WHEN userid IS NULL THEN 'no_userid' WHEN listed THEN 'unknown_location' ELSE 'unknown_user' END AS reason,
       searches
FROM (FROM users ANTI JOIN reported USING (snapshot_month, userid))
LEFT JOIN (SELECT DISTINCT snapshot_month, userid, true AS listed FROM user_map) USING (snapshot_month, userid)
