SELECT userid, createdat, cassandra_timestamp, nullif(keyword, '') AS keyword, nullif(searchtype, '') AS searchtype,
       count(*) AS copies, year(createdat)::INT AS year, month(createdat)::INT AS month, day(createdat)::INT AS day
FROM (${typed_lake_rows}) WHERE userid <> '' AND createdat IS NOT NULL GROUP BY ALL
