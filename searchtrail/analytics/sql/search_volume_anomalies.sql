WITH daily AS (
    SELECT g.searchtype, event_date, count(userid) AS searches
    FROM (SELECT event_date, unnest(['movie', 'tv', 'person']) AS searchtype FROM (${log_dates})) g
    LEFT JOIN search_log s ON s.searchtype = g.searchtype AND createdat::DATE = event_date
    GROUP BY ALL
), compared AS (
    SELECT d.searchtype, d.event_date, d.searches,
           CASE WHEN count(e.searches) = 3 THEN median(e.searches)::BIGINT END AS expected
    FROM daily d LEFT JOIN daily e ON e.searchtype = d.searchtype AND d.event_date - e.event_date IN (7, 14, 21)
    GROUP BY d.searchtype, d.event_date, d.searches
)
SELECT *, searches / nullif(expected, 0) AS ratio,
       CASE WHEN ratio >= 1.5 THEN 'spike' WHEN ratio <= 0.5 THEN 'drop' END AS flag
FROM compared
