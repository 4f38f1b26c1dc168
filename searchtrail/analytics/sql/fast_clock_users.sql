SELECT userid, count(*) AS searches, count(*) FILTER (createdat > cassandra_timestamp) AS ahead,
       max(epoch_us(createdat) - epoch_us(cassandra_timestamp)) AS max_lead_us,
       max(cassandra_timestamp) FILTER (createdat > cassandra_timestamp) AS last_ahead_at
FROM search_log GROUP BY userid HAVING ahead > 0
