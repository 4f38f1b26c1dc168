SELECT * REPLACE (
    ${iso_time:createdat} AS createdat,
    ${iso_time:cassandra_timestamp} AS cassandra_timestamp)
FROM lake_rows
