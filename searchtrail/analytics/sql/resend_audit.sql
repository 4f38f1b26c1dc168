WITH copies AS (
    SELECT createdat::DATE AS event_date, row_number() OVER in_order AS copy_no,
           epoch_us(cassandra_timestamp) - epoch_us(min(cassandra_timestamp) OVER in_order) AS delay_us
    FROM search_log
    WINDOW in_order AS (PARTITION BY userid, createdat, keyword, searchtype ORDER BY cassandra_timestamp)
)
SELECT event_date, count(*) FILTER (copy_no = 1) AS searches, count(*) FILTER (copy_no = 2) AS resent_searches,
       count(*) FILTER (copy_no > 1) AS extra_rows, max(delay_us) AS max_delay_us
FROM copies GROUP BY ALL
