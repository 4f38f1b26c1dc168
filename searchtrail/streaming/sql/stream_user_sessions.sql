WITH moments AS (
    SELECT userid, createdat, count(*) AS searches,
           createdat > lag(createdat) OVER (PARTITION BY userid ORDER BY createdat) + INTERVAL 30 MINUTE AS starts
    FROM search_log GROUP BY userid, createdat
)
SELECT userid, min(createdat) AS first_search_at, max(createdat) AS last_search_at, sum(searches)::BIGINT AS searches
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY userid ORDER BY createdat) AS visit FROM moments)
GROUP BY userid, visit
