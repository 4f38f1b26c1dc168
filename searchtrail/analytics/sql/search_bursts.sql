WITH loads AS (
    SELECT userid, createdat,
           count(*) OVER (PARTITION BY userid ORDER BY epoch_us(createdat) RANGE 59999999 PRECEDING) AS recent
    FROM (SELECT DISTINCT userid, createdat, keyword, searchtype FROM search_log)
)
SELECT userid, max(recent) AS peak_load, first(createdat ORDER BY recent DESC, createdat) AS peak_at,
       count(*) FILTER (recent >= 20) AS burst_searches, count(*) AS searches
FROM loads GROUP BY userid HAVING peak_load >= 20
