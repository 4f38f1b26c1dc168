WITH followed AS (
    SELECT m.userid, ${folded:m.query_text} AS failed_query, ${folded:h.query_text} AS next_query
    FROM (FROM search_responses WHERE len(results) = 0) m
    LEFT JOIN (FROM search_responses WHERE len(results) > 0) h
        ON h.userid = m.userid AND h.requested_at > m.requested_at
            AND h.requested_at <= m.requested_at + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY m.request_id ORDER BY h.requested_at, h.request_id) = 1
)
SELECT failed_query, next_query, count(*) AS misses, count(DISTINCT userid) AS users FROM followed GROUP BY ALL
