WITH candidates AS (
    SELECT keyword, count(DISTINCT userid) AS users FROM (${folded_searches}) GROUP BY ALL HAVING users >= 2
)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY users DESC, keyword)::INT AS position, keyword, users
FROM (SELECT *, left(keyword, unnest(generate_series(1, least(10, length(keyword))))) AS typed FROM candidates)
QUALIFY position <= 5
