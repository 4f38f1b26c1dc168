WITH records AS (
    SELECT *, 'event' AS source,
           row_number() OVER (PARTITION BY userid ORDER BY createdat DESC, cassandra_timestamp DESC) AS position
    FROM search_log
    UNION ALL BY NAME
    SELECT *, 'history' AS source,
           row_number() OVER (PARTITION BY userid ORDER BY createdat DESC NULLS LAST, _id) AS position
    FROM search_history
    UNION ALL BY NAME
    SELECT _id AS userid, 'legacy' AS source, generate_subscripts(searchhistory, 1) AS position,
           unnest(searchhistory, recursive := true)
    FROM accounts
)
SELECT userid, source, position, _id AS document_id, id, image, title, searchtype, keyword, createdat,
       cassandra_timestamp
FROM records SEMI JOIN (${erasure_users}) USING (userid)
