SELECT run_no, nullif(userid, '') AS userid, strftime(s.createdat, '%Y-%m-%d %H:%M:%S.%f') AS createdat,
       cassandra_timestamp, nullif(keyword, '') AS keyword, nullif(searchtype, '') AS searchtype
FROM search_log s
JOIN (${export_runs}) ON cassandra_timestamp <= run_time AND (mark_before IS NULL OR s.createdat > mark_before)
