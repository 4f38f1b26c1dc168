SELECT min(run_no) AS run_no, userid, createdat, cassandra_timestamp, keyword, searchtype,
       createdat::DATE AS event_date
FROM search_log JOIN (${export_runs}) ON cassandra_timestamp <= run_time
GROUP BY ALL
