SELECT createdat::DATE AS event_date, strftime(createdat, '%Y-%m') AS event_month, count(*) AS searches,
       count(DISTINCT userid) AS users, count(DISTINCT keyword) AS keywords,
       min(cassandra_timestamp) AS first_ingest, max(cassandra_timestamp) AS last_ingest
FROM search_log GROUP BY ALL
