WITH arrivals AS (
    SELECT createdat, cassandra_timestamp::DATE + (cassandra_timestamp::TIME > TIME '03:00:00')::INT AS run_date
    FROM search_log
), runs AS (
    SELECT r.run_date, (SELECT max(createdat) FROM arrivals a WHERE a.run_date < r.run_date) AS mark_before
    FROM (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
        FROM arrivals) r
)
SELECT run_date, mark_before, count(createdat) AS rows_arrived,
       count(createdat) FILTER (mark_before IS NULL OR createdat > mark_before) AS rows_new,
       count(*) FILTER (createdat = mark_before) AS rows_on_mark,
       count(*) FILTER (createdat < mark_before) AS rows_behind
FROM runs LEFT JOIN arrivals USING (run_date) GROUP BY ALL
