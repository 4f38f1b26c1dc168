SELECT date_trunc('hour', createdat) AS hour_start, searchtype, count(*) AS searches,
       count(*) FILTER (cassandra_timestamp > createdat + INTERVAL 1 HOUR) AS late_searches,
       max(createdat) AS last_search_at
FROM search_log GROUP BY ALL
