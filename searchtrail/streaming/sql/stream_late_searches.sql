WITH marks AS (
    SELECT ingest_date, (SELECT max(createdat) FROM search_log WHERE cassandra_timestamp < ingest_date) AS high_mark
    FROM (SELECT DISTINCT cassandra_timestamp::DATE AS ingest_date FROM search_log)
)
SELECT userid, createdat, cassandra_timestamp, keyword, searchtype, high_mark
FROM search_log JOIN marks ON ingest_date = cassandra_timestamp::DATE
WHERE createdat < high_mark - INTERVAL 24 HOUR
