SELECT strftime(createdat, '%Y-%m') AS report_month, userid, count(*) AS searches,
       count(DISTINCT createdat::DATE) AS active_days, count(DISTINCT keyword) AS keywords,
       count(*) FILTER (searchtype = 'movie') AS movie, count(*) FILTER (searchtype = 'tv') AS tv,
       count(*) FILTER (searchtype = 'person') AS person, searches - movie - tv - person AS other_type,
       count(*) FILTER (hour(createdat) // 6 = 0) AS night, count(*) FILTER (hour(createdat) // 6 = 1) AS morning,
       count(*) FILTER (hour(createdat) // 6 = 2) AS afternoon, count(*) FILTER (hour(createdat) // 6 = 3) AS evening,
       count(*) FILTER (dayofweek(createdat) IN (0, 6)) / searches AS weekend_share
FROM search_log GROUP BY report_month, userid
