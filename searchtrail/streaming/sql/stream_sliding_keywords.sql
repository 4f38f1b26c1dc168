WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, createdat) - to_hours(hours_back) AS window_start, keyword, count(*) AS searches
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM (${folded_searches})) GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, keyword)::INT AS position,
       keyword, searches
FROM counts QUALIFY position <= 5
