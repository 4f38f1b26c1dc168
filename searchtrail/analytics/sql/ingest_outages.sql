WITH silences AS (
    SELECT lag(cassandra_timestamp) OVER (ORDER BY cassandra_timestamp) AS stopped_at, cassandra_timestamp AS resumed_at
    FROM search_log QUALIFY resumed_at > stopped_at + INTERVAL 1 HOUR
)
SELECT stopped_at, resumed_at, count(*) AS backlog
FROM silences JOIN search_log ON createdat > stopped_at AND createdat < resumed_at
GROUP BY ALL
