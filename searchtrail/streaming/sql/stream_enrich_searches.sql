SELECT userid, createdat, cassandra_timestamp, keyword, searchtype, dayofweek(createdat) IN (0, 6) AS is_weekend,
       ${time_period:createdat} AS time_period, category, subscription_type, location, region
FROM (${labelled_searches})
