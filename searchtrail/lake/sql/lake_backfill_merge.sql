SELECT s.userid, s.createdat, s.cassandra_timestamp, s.keyword, s.searchtype,
       CASE WHEN count(l.userid) = 0 THEN 'inserted'
            WHEN count(l.userid) = 1 AND bool_and(l.keyword IS NOT DISTINCT FROM s.keyword)
                AND bool_and(l.searchtype IS NOT DISTINCT FROM s.searchtype) THEN 'kept'
            ELSE 'repaired' END AS action
FROM search_log s
LEFT JOIN (${typed_lake_rows}) l
    ON s.userid = l.userid AND s.createdat = l.createdat AND s.cassandra_timestamp = l.cassandra_timestamp
GROUP BY s.userid, s.createdat, s.cassandra_timestamp, s.keyword, s.searchtype
