WITH steps AS (
    SELECT userid, lag(keyword) OVER in_order AS from_keyword, keyword AS to_keyword
    FROM (${folded_searches})
    WINDOW in_order AS (PARTITION BY userid ORDER BY createdat, keyword)
    QUALIFY from_keyword <> to_keyword AND createdat <= lag(createdat) OVER in_order + INTERVAL 30 MINUTE
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_keyword) AS probability
FROM (SELECT from_keyword, to_keyword, count(*) AS transitions, count(DISTINCT userid) AS users FROM steps GROUP BY ALL)
