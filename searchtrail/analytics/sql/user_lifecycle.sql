WITH activity AS (
    SELECT *, min(active_in) OVER (PARTITION BY userid) AS first_week,
           lag(active_in) OVER in_order AS week_before, lead(active_in) OVER in_order AS week_after
    FROM (SELECT DISTINCT userid, date_trunc('week', createdat)::DATE AS active_in FROM search_log)
    WINDOW in_order AS (PARTITION BY userid ORDER BY active_in)
)
SELECT week_start, count(*) FILTER (active_in = week_start) AS active,
       count(*) FILTER (first_week = week_start) AS new_users,
       count(*) FILTER (week_before = week_start - 7) AS retained, active - new_users - retained AS returned,
       count(*) FILTER (active_in < week_start AND week_after IS DISTINCT FROM week_start) AS lapsed
FROM (SELECT DISTINCT date_trunc('week', event_date)::DATE AS week_start FROM (${log_dates}))
LEFT JOIN activity ON active_in BETWEEN week_start - 7 AND week_start
GROUP BY week_start
