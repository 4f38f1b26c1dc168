SELECT event_date, count(DISTINCT userid) FILTER (active_on = event_date) AS users_1d,
       count(DISTINCT userid) FILTER (active_on > event_date - 7) AS users_7d, count(DISTINCT userid) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM (${log_dates})
LEFT JOIN (SELECT DISTINCT userid, createdat::DATE AS active_on FROM search_log)
    ON active_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date
