SELECT userid, searches, row_number() OVER ranked AS position, ceil(10 * position / count(*) OVER ())::INT AS decile,
       sum(searches) OVER ranked / sum(searches) OVER () AS cumulative_share
FROM (SELECT userid, count(*) AS searches FROM search_log GROUP BY ALL)
WINDOW ranked AS (ORDER BY searches DESC, userid)
