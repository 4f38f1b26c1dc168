SELECT nullif(userid, '') AS userid, strftime(createdat, '%Y-%m-%d %H:%M:%S.%f') AS createdat,
       cassandra_timestamp, nullif(keyword, '') AS keyword, nullif(searchtype, '') AS searchtype
FROM search_log
