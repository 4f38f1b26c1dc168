WITH plans AS (
    SELECT snapshot_month, userid, min(subscription_type) AS plan, coalesce(any_value(searches), 0) AS searches
    FROM user_map
    LEFT JOIN (SELECT strftime(createdat, '%Y-%m') AS snapshot_month, userid, count(*) AS searches
        FROM search_log GROUP BY ALL)
        USING (snapshot_month, userid)
    WHERE subscription_type IS NOT NULL GROUP BY snapshot_month, userid
)
SELECT b.snapshot_month AS report_month, a.plan AS old_plan, b.plan AS new_plan, count(*) AS users,
       sum(a.searches)::BIGINT AS searches_before, sum(b.searches)::BIGINT AS searches_after,
       count(*) FILTER (a.searches > 0 AND b.searches = 0) AS went_silent
FROM plans a
JOIN plans b
    ON a.userid = b.userid
        AND b.snapshot_month = strftime(strptime(a.snapshot_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m')
GROUP BY ALL
