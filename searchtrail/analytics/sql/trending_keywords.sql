WITH weekly AS (
    SELECT date_trunc('week', createdat)::DATE AS week_start, keyword, count(DISTINCT userid) AS users
    FROM (${folded_searches}) GROUP BY ALL
), gains AS (
    SELECT b.*, coalesce(a.users, 0) AS previous_users, b.users - previous_users AS gain
    FROM weekly b LEFT JOIN weekly a ON a.keyword = b.keyword AND a.week_start = b.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, keyword)::INT AS position,
       keyword, users, previous_users, gain
FROM gains WHERE gain > 0 QUALIFY position <= 20
