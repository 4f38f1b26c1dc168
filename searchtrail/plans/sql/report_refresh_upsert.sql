WITH searches AS (
    SELECT *, strftime(createdat, '%Y-%m') AS report_month,
           least(4, greatest(1, date_diff('month', DATE '2024-08-01', cassandra_timestamp::DATE)))::INT AS batch_no
    FROM search_log
), keywords AS (
    SELECT report_month, userid, keyword AS top_keyword FROM searches WHERE keyword IS NOT NULL
    GROUP BY report_month, userid, keyword
    QUALIFY row_number() OVER (PARTITION BY report_month, userid ORDER BY count(*) DESC, keyword) = 1
)
SELECT report_month, userid, count(*) AS searches, count(DISTINCT createdat::DATE) AS active_days, top_keyword,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM searches LEFT JOIN keywords USING (report_month, userid)
GROUP BY ALL
