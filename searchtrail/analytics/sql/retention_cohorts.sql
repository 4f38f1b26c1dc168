WITH activity AS (
    SELECT *, min(week_start) OVER (PARTITION BY userid) AS cohort_week
    FROM (SELECT DISTINCT userid, date_trunc('week', createdat)::DATE AS week_start FROM search_log)
), grid AS (
    SELECT *,
           unnest(generate_series(0, ((SELECT max(week_start) FROM activity) - cohort_week) // 7))::INT AS weeks_since
    FROM (SELECT cohort_week, count(DISTINCT userid) AS cohort_size FROM activity GROUP BY ALL)
)
SELECT g.cohort_week, weeks_since, cohort_size, count(userid) AS active_users, active_users / cohort_size AS retention
FROM grid g LEFT JOIN activity a ON a.cohort_week = g.cohort_week AND week_start = g.cohort_week + 7 * weeks_since
GROUP BY g.cohort_week, weeks_since, cohort_size
