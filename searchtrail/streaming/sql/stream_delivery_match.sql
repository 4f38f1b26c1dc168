SELECT change_id, documentkey, count(s.userid) AS deliveries, min(cassandra_timestamp) AS first_ingest_at,
       CASE deliveries WHEN 0 THEN 'missing' WHEN 1 THEN 'delivered' ELSE 'repeated' END AS status
FROM (SELECT DISTINCT * FROM search_changes WHERE operationtype = 'insert' AND fulldocument IS NOT NULL)
LEFT JOIN search_log s
    ON s.userid = fulldocument.userid AND s.createdat = fulldocument.createdat AND s.keyword = fulldocument.keyword
    AND cassandra_timestamp BETWEEN clustertime AND clustertime + INTERVAL 1 HOUR
GROUP BY change_id, documentkey
