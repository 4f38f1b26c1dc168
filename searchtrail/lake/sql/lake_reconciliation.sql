WITH days AS (
    SELECT coalesce(s.createdat, l.createdat)::DATE AS event_date, count(s.userid) AS stored_rows,
           coalesce(sum(copies), 0)::BIGINT AS exported_rows, count(s.userid) FILTER (copies > 0) AS matched_rows,
           coalesce(sum(copies) FILTER (s.userid IS NULL), 0)::BIGINT AS stray_rows
    FROM search_log s
    FULL JOIN (SELECT userid, createdat, cassandra_timestamp, count(*) AS copies
        FROM (${typed_lake_rows}) GROUP BY ALL) l
        ON s.userid = l.userid AND s.createdat = l.createdat AND s.cassandra_timestamp = l.cassandra_timestamp
    GROUP BY event_date
)
SELECT event_date, stored_rows, exported_rows, matched_rows, stored_rows - matched_rows AS missing_rows,
       exported_rows - matched_rows - stray_rows AS doubled_rows, stray_rows
FROM days
