WITH lags AS (
    SELECT cassandra_timestamp::DATE AS ingest_date, createdat,
           epoch_us(cassandra_timestamp) - epoch_us(createdat) AS lag_us
    FROM search_log
)
SELECT ingest_date, count(*) AS searches, count(*) FILTER (lag_us < 0) AS ahead,
       count(*) FILTER (lag_us > 3600000000) AS over_hour,
       count(*) FILTER (createdat < date_trunc('month', ingest_date)) AS earlier_month,
       list_sort(list(lag_us))[(searches * 50 + 99) // 100] AS p50_lag_us,
       list_sort(list(lag_us))[(searches * 99 + 99) // 100] AS p99_lag_us, max(lag_us) AS max_lag_us
FROM lags GROUP BY ingest_date
