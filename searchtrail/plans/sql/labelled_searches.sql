SELECT s.*, k.category, u.userid IS NOT NULL AS listed, u.subscription_type, u.location, u.age, u.gender,
       r.region, r.time_zone
FROM (SELECT *, strftime(createdat, '%Y-%m') AS report_month FROM search_log) s
LEFT JOIN (SELECT snapshot_month, most_search, min(category) AS category FROM keyword_map GROUP BY ALL) k
    ON k.snapshot_month = s.report_month AND k.most_search = s.keyword
LEFT JOIN (
    SELECT snapshot_month, userid, min(subscription_type) AS subscription_type, min(location) AS location,
           min(age) AS age, min(gender) AS gender
    FROM user_map GROUP BY ALL
) u ON u.snapshot_month = s.report_month AND u.userid = s.userid
LEFT JOIN (
    SELECT snapshot_month, location, min(region) AS region, min(time_zone) AS time_zone FROM region_map GROUP BY ALL
) r ON r.snapshot_month = s.report_month AND r.location = u.location
