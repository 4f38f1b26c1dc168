SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY createdat DESC, cassandra_timestamp DESC) AS position,
       createdat, cassandra_timestamp, keyword, searchtype
FROM search_log
