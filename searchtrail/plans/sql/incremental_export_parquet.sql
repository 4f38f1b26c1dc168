SELECT run_no, userid, createdat, keyword, searchtype,
       year(createdat)::INT AS year, month(createdat)::INT AS month, day(createdat)::INT AS day
FROM search_log
JOIN (${export_runs})
    ON cassandra_timestamp <= run_time AND (mark_before IS NULL
        OR source_max > mark_before AND createdat >= mark_before)
