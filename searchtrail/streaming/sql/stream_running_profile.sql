SELECT strftime(createdat, '%Y-%m') AS report_month, userid, count(*) AS searches,
       count(DISTINCT createdat::DATE) AS active_days, printf('%.2f', active_days / 30 * 100) AS activeness,
       max(createdat) AS last_search_at, last(keyword ORDER BY createdat, cassandra_timestamp) AS last_keyword
FROM search_log GROUP BY report_month, userid
