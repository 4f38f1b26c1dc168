SELECT report_month, region, subscription_type, category, count(*) AS searches, count(DISTINCT userid) AS users
FROM (
    SELECT report_month, userid, coalesce(region, 'unknown') AS region,
           coalesce(subscription_type, 'unknown') AS subscription_type, coalesce(category, 'unknown') AS category
    FROM (${labelled_searches})
)
GROUP BY report_month, CUBE (region, subscription_type, category)
